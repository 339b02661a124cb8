"""DuckDB expressions and CTEs shared by the ``*_SQL`` statements."""

from __future__ import annotations

from tillcast.columns import CATEGORY_COLUMNS, VECTOR_COLUMNS

V = "(SELECT count(*) FROM merchant_index)"
CODES = ", ".join(CATEGORY_COLUMNS)
TRAINING_ROWS = "(SELECT * FROM example_shards WHERE split = 'train' AND epoch = 0)"


def number(vector: str) -> str:
    values = f'{vector}."values"'
    return f"CASE WHEN len({values}) = 0 THEN 0 WHEN isfinite({values}[1]) THEN {values}[1] END"


def code_or_unknown(code: str, unknown_code: str) -> str:
    return f"CASE WHEN {code} BETWEEN 0 AND {unknown_code} THEN {code} ELSE {unknown_code} END"


def padded_set(unknown_code: str) -> str:
    entries = [
        code_or_unknown(f"merchant_set[{index}]", unknown_code) for index in range(1, 6)
    ]
    return f"[{', '.join(entries + [unknown_code] * 5)}]"


NUMERIC_FEATURES = f"[{', '.join(map(number, VECTOR_COLUMNS))}]"

VALID_EXAMPLES = f"""(
    SELECT idx, {CODES}, merchant_set, label, {NUMERIC_FEATURES} AS numeric_features
    FROM joined_features WHERE list_count(numeric_features) = 13
)"""

CLASS_WEIGHTS_CTES = f"""
counts AS (
    SELECT item_id, count(*) AS n FROM (SELECT unnest(merchant_set) AS item_id FROM {TRAINING_ROWS})
    WHERE item_id IS NOT NULL GROUP BY item_id
),
balanced AS (SELECT item_id, n, sum(n) OVER () / (count(*) OVER () * n) AS weight FROM counts),
class_weights AS (
    SELECT *, coalesce((weight - min(weight) OVER ())
                       / nullif(max(weight) OVER () - min(weight) OVER (), 0), 1)
        AS normalized_weight
    FROM balanced
)"""

BATCH_STEPS_CTES = """
files AS (
    SELECT split, epoch, file_no, count(*) AS n_rows,
           ((row_number() OVER (PARTITION BY split, epoch ORDER BY file_no) - 1)
            // ((count(*) OVER (PARTITION BY split, epoch) + 3) // 4))::INT AS reader
    FROM example_shards GROUP BY split, epoch, file_no
),
placed AS (
    SELECT e.*, reader, count(*) OVER (PARTITION BY split, epoch) // 4 AS n_steps,
           row_number() OVER (PARTITION BY split, epoch, reader ORDER BY file_no, row_no) - 1
               AS place
    FROM example_shards e JOIN files USING (split, epoch, file_no)
),
stepped AS (
    SELECT *, place // 4 AS batch, (place % 4)::INT AS slot,
           dense_rank() OVER (PARTITION BY split, epoch ORDER BY place // 4, reader) - 1 AS step
    FROM placed
)"""

OUTCOMES_CTES = """
class_scores AS (
    SELECT run_id, epoch, step, idx, label, unnest(scores)::DOUBLE AS score,
           generate_subscripts(scores, 1) - 1 AS class
    FROM batch_scores WHERE list_bool_and(list_transform(scores, lambda s: isfinite(s)))
),
ranked_scores AS (
    SELECT *, score - max(score) OVER example AS shifted,
           row_number() OVER (example ORDER BY score DESC, class) AS place
    FROM class_scores WINDOW example AS (PARTITION BY run_id, epoch, idx)
),
outcomes AS (
    SELECT run_id, epoch, step, idx, label, min(class) FILTER (place = 1) AS prediction,
           min(place) FILTER (class = label) AS label_rank,
           ln(sum(exp(shifted))) - min(shifted) FILTER (class = label) AS loss,
           (min(place) FILTER (class = label) = 1)::INT AS hit
    FROM ranked_scores GROUP BY run_id, epoch, step, idx, label
)"""

LOG_RECORDS_CTES = """
records AS (
    SELECT run_id, phase, epoch, step, CASE WHEN isfinite(loss) THEN loss END AS loss,
           CASE WHEN isfinite(accuracy) THEN accuracy END AS accuracy
    FROM step_logs
    QUALIFY row_number() OVER (PARTITION BY run_id, phase, epoch, step ORDER BY logged_at DESC) = 1
),
validated AS (
    SELECT run_id, epoch, avg(loss) AS loss, avg(accuracy) AS accuracy
    FROM records WHERE phase = 'validation' GROUP BY run_id, epoch
),
last_epochs AS (
    SELECT * FROM validated QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY epoch DESC) = 1
),
best_epochs AS (
    SELECT * FROM validated WHERE round(accuracy, 9) >= 0
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY round(accuracy, 9) DESC, epoch DESC) = 1
)"""


def network(examples: str, *checkpoints: str) -> str:
    """Build CTEs for the default network's forward pass over ``examples``.

    The results are exposed as the ``classes`` and ``scored`` CTEs.
    """
    category_joins = "".join(
        f"""
    JOIN weights c{index} ON c{index}.checkpoint_name = e.checkpoint_name
        AND c{index}.tensor = '{name}' AND c{index}.row_no = e.row{index}"""
        for index, name in enumerate(CATEGORY_COLUMNS)
    )
    category_row_exprs = ", ".join(
        f"{code_or_unknown(name, f'last{index}')} AS row{index}"
        for index, name in enumerate(CATEGORY_COLUMNS)
    )
    max_row_exprs = ", ".join(
        f"max(row_no) FILTER (tensor = '{name}') AS last{index}"
        for index, name in enumerate((*CATEGORY_COLUMNS, "merchant_set"))
    )
    return f"""
weights AS (SELECT checkpoint_name, tensor, row_no, vec::DOUBLE[] AS vec FROM model_weights),
layers AS (
    SELECT w.*, b.vec[1] AS bias FROM weights w JOIN weights b USING (checkpoint_name, row_no)
    WHERE w.tensor LIKE '%_weight' AND b.tensor = replace(w.tensor, '_weight', '_bias')
),
examples AS MATERIALIZED (
    SELECT *, row_number() OVER () AS example, {category_row_exprs}, {padded_set("last6")} AS set_rows
    FROM (SELECT *, unnest({list(checkpoints)}) AS checkpoint_name FROM {examples})
    JOIN (SELECT checkpoint_name, {max_row_exprs} FROM weights GROUP BY 1) USING (checkpoint_name)
),
set_elements AS (
    SELECT example, unnest(vec) AS value, generate_subscripts(vec, 1) AS element
    FROM (SELECT example, checkpoint_name, unnest(set_rows) AS row_no FROM examples)
    JOIN weights USING (checkpoint_name, row_no) WHERE tensor = 'merchant_set'
),
pooled AS (
    SELECT example, list(total ORDER BY element) AS sum_vec, list(top ORDER BY element) AS max_vec
    FROM (SELECT example, element, sum(value) AS total, max(value) AS top
          FROM set_elements GROUP BY example, element)
    GROUP BY example
),
embedded AS (
    SELECT example, e.checkpoint_name,
           c0.vec || c1.vec || c2.vec || c3.vec || c4.vec || c5.vec || sum_vec || numeric_features
               AS inputs
    FROM examples e JOIN pooled USING (example) {category_joins}
),
hidden AS (
    SELECT example, checkpoint_name,
           list(greatest(list_inner_product(vec, inputs) + bias, 0) ORDER BY row_no) AS units
    FROM embedded JOIN layers USING (checkpoint_name) WHERE tensor = 'fc0_weight' GROUP BY 1, 2
),
raw_scores AS (
    SELECT example, row_no AS class, list_inner_product(vec, units) + bias AS score
    FROM hidden JOIN layers USING (checkpoint_name) WHERE tensor = 'fc1_weight'
),
shifted_scores AS (
    SELECT example, class, score - top AS shifted FROM raw_scores
    JOIN (SELECT example, max(score) AS top FROM raw_scores GROUP BY 1) USING (example)
),
classes AS (
    SELECT example, class, shifted, shifted - total AS logp FROM shifted_scores
    JOIN (SELECT example, ln(sum(exp(shifted))) AS total FROM shifted_scores GROUP BY 1)
    USING (example)
),
scored AS (
    SELECT e.*, prediction, prediction_logp, own.logp AS label_logp,
           CASE WHEN own.logp IS NOT NULL THEN (prediction = label)::INT END AS hit
    FROM examples e
    JOIN (SELECT example, min(class) AS prediction, max(logp) AS prediction_logp
          FROM classes WHERE shifted = 0 GROUP BY 1) USING (example)
    LEFT JOIN classes own ON own.example = e.example AND own.class = e.label
)"""
