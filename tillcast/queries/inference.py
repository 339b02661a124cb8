"""Inference and evaluation queries for saved checkpoints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import CATEGORY_COLUMNS, TEST, VALIDATION
from tillcast.model import embeddings
from tillcast.model.checkpoint import Checkpoint
from tillcast.model.scoring import Scorer
from tillcast.operators import metrics
from tillcast.operators.assembly import select_valid_examples
from tillcast.operators.splits import filter_first_epoch, one_pass
from tillcast.parallel import map_concurrently, spread, run_concurrently
from tillcast.plans import estimate, evaluate, predict
from tillcast.queries import sql_parts as sql
from tillcast.sources.checkpoints import (
    BEST,
    LAST,
    extract_checkpoints,
    read_checkpoints,
    write_checkpoints,
)
from tillcast.sources.networks import load_networks
from tillcast.sources.storage import resolve_output_dir, create_small_dataframe
from tillcast.sources.tables import (
    CUSTOM_FEATURES,
    EXAMPLE_SHARDS,
    JOINED_FEATURES,
    MERCHANT_INDEX,
    MERCHANTS,
    MODEL_WEIGHTS,
    NETWORK_WEIGHTS,
)

_TEST_ROWS = "(SELECT * FROM stepped WHERE split = 'test')"


def _load_best_checkpoint(spark: SparkSession, data_dir: str) -> Checkpoint:
    return read_checkpoints(spark, MODEL_WEIGHTS.path_in(data_dir), BEST)[BEST]


def _build_checkpoint_table(
    spark: SparkSession, results: dict[str, dict], result_schema: str
) -> DataFrame:
    records = [{"checkpoint_name": name, **result} for name, result in results.items()]
    return create_small_dataframe(
        spark, records, f"checkpoint_name string, {result_schema}"
    )


def model_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export and reload all checkpoints, and return their training progress and validation loss.

    Returns one row per checkpoint. The round trip shows that an exported model is complete before
    it is used downstream.
    """
    output_path = resolve_output_dir(spark, "checkpoints", output_dir)
    write_checkpoints(
        read_checkpoints(spark, MODEL_WEIGHTS.path_in(data_dir)), output_path
    )
    reloaded_checkpoints = read_checkpoints(spark, output_path)
    validation_df = spread(one_pass(EXAMPLE_SHARDS.load(spark, data_dir), VALIDATION))

    def summarize_checkpoint(name: str) -> dict:
        checkpoint = reloaded_checkpoints[name]
        progress = {
            "epochs_done": checkpoint.epochs_done,
            "updates_done": checkpoint.updates_done,
        }
        return {**progress, "loss": Scorer(checkpoint).mean_loss(validation_df)}

    result_schema = "epochs_done int, updates_done bigint, loss double"
    return _build_checkpoint_table(
        spark,
        map_concurrently(spark, reloaded_checkpoints, summarize_checkpoint),
        result_schema,
    )


MODEL_TABLE_SQL = f"""
WITH {sql.network("(SELECT * FROM example_shards WHERE split = 'validation')", BEST, LAST)}
SELECT checkpoint_name, epochs_done, updates_done, avg(-label_logp) AS loss
FROM (SELECT DISTINCT checkpoint_name, epochs_done, updates_done FROM model_weights)
LEFT JOIN scored USING (checkpoint_name) GROUP BY ALL
"""


def embedding_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the embedding for each category index of every example.

    Returns six rows per example, using the best checkpoint. Unknown indices map to the last row of
    the embedding table, which is all zeros.
    """
    features_df = JOINED_FEATURES.load(spark, data_dir)
    return embeddings.lookup_category_embeddings(
        features_df, _load_best_checkpoint(spark, data_dir), ["idx"]
    )


EMBEDDING_LOOKUP_SQL = f"""
WITH best AS (
    SELECT tensor AS feature, row_no, vec FROM model_weights WHERE checkpoint_name = 'best'
)
SELECT idx, feature, row_no, vec FROM (
    SELECT idx, feature, {sql.code_or_unknown("code", "last_row")} AS row_no
    FROM (SELECT idx, unnest({list(CATEGORY_COLUMNS)}) AS feature, unnest([{sql.CODES}]) AS code
          FROM joined_features)
    JOIN (SELECT feature, max(row_no) AS last_row FROM best GROUP BY feature) USING (feature)
) JOIN best USING (feature, row_no)
"""


def embedding_bag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply sum, mean and max pooling to the embeddings of each example's padded merchant set.

    Pooling covers all ten positions, including padding, as it does in the model.
    """
    features_df = JOINED_FEATURES.load(spark, data_dir)
    return embeddings.pool_set_embeddings(
        features_df, _load_best_checkpoint(spark, data_dir), ["idx"]
    )


EMBEDDING_BAG_SQL = f"""
WITH {sql.network("(SELECT *, []::DOUBLE[] AS numeric_features FROM joined_features)", BEST)}
SELECT idx, sum_vec, list_transform(sum_vec, lambda x: x / 10) AS mean_vec, max_vec
FROM examples JOIN pooled USING (example)
"""


def concat_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the first layer's 645-dimensional input vector for each valid example.

    Concatenates the six category embeddings, the sum-pooled merchant set embedding and the 13
    numeric features, in that order.
    """
    examples = select_valid_examples(JOINED_FEATURES.load(spark, data_dir))
    return embeddings.build_network_inputs(
        examples, _load_best_checkpoint(spark, data_dir), ["idx"]
    )


CONCAT_FEATURES_SQL = f"""
WITH {sql.network(sql.VALID_EXAMPLES, BEST)}
SELECT idx, inputs FROM examples JOIN embedded USING (example)
"""


def score_examples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and read back the best checkpoint's next-merchant prediction for each valid example.

    The output includes the log-probabilities of the prediction and of the label, if known. Rows
    with a missing numeric feature are written to a quarantine directory instead.
    """
    input_paths = (
        table.path_in(data_dir)
        for table in (JOINED_FEATURES, MERCHANT_INDEX, MODEL_WEIGHTS)
    )
    output_path = resolve_output_dir(spark, "scored", output_dir)
    return predict.score_table(spark, *input_paths, output_path)


SCORE_EXAMPLES_SQL = f"""
WITH {sql.network(sql.VALID_EXAMPLES, BEST)}
SELECT idx, prediction, merchant_id, prediction_logp, label, label_logp
FROM scored JOIN merchant_index ON merchant_idx = prediction
"""


def score_configured_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a custom feature table with every saved checkpoint of each configured network.

    Returns one row per network, checkpoint and example with valid numeric features for that network.
    """
    tables = CUSTOM_FEATURES, NETWORK_WEIGHTS, MERCHANT_INDEX
    features_df, weights, dictionary = (table.load(spark, data_dir) for table in tables)
    prediction_dfs = []
    columns = ("idx", "label", "prediction", "merchant_id", "label_logp")
    for network_id, network in load_networks(spark, data_dir).items():
        examples = select_valid_examples(features_df, network)
        network_weights = weights.filter(f"network_id = {network_id}")
        for name, checkpoint in extract_checkpoints(
            network_weights, network=network
        ).items():
            predictions = predict.predict_merchants(
                examples, checkpoint, dictionary, "idx", "label"
            )
            model_columns = F.expr(f"{network_id}L AS network_id"), F.lit(name).alias(
                "checkpoint_name"
            )
            prediction_dfs.append(predictions.select(*model_columns, *columns))
    return reduce(DataFrame.union, prediction_dfs)


def top_k_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five next merchants for each valid example, with names and probabilities.

    Probabilities are normalized over all merchants, so the top five sum to less than 1. Previously
    visited merchants remain candidates because users often return to them.
    """
    return predict.predict_top_k_merchants(
        select_valid_examples(JOINED_FEATURES.load(spark, data_dir)),
        _load_best_checkpoint(spark, data_dir),
        MERCHANT_INDEX.load(spark, data_dir),
        MERCHANTS.load(spark, data_dir),
        k=5,
    )


TOP_K_PREDICTIONS_SQL = f"""
WITH {sql.network(sql.VALID_EXAMPLES, BEST)},
leading_classes AS (
    SELECT example, class AS merchant_idx, exp(logp) AS probability,
           (row_number() OVER (PARTITION BY example ORDER BY shifted DESC, class))::INT AS rank
    FROM classes QUALIFY rank <= 5
)
SELECT idx, rank, merchant_idx, merchant_id, merchant_name, probability
FROM leading_classes JOIN examples USING (example) JOIN merchant_index USING (merchant_idx)
LEFT JOIN merchants USING (merchant_id)
"""


def evaluate_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each checkpoint's test loss and accuracy, and also write them as JSON.

    Returns one row per checkpoint. ``loss`` and ``accuracy`` are averaged over batches, so they are
    comparable with the validation metrics. The ``row_`` metrics are averaged over all examples with
    a known label.
    """
    output_path = resolve_output_dir(spark, "evaluation", output_dir)
    results = evaluate.evaluate_model(
        spark,
        EXAMPLE_SHARDS.path_in(data_dir),
        MODEL_WEIGHTS.path_in(data_dir),
        output_path,
    )
    return _build_checkpoint_table(
        spark,
        results,
        "n_steps bigint, loss double, accuracy double, n_rows bigint, n_known bigint, "
        "row_loss double, row_accuracy double",
    )


EVALUATE_MODEL_SQL = f"""
WITH {sql.BATCH_STEPS_CTES}, {sql.network(_TEST_ROWS, BEST, LAST)},
batches AS (
    SELECT checkpoint_name, step, avg(-label_logp) AS loss, avg(hit) AS accuracy
    FROM scored WHERE step < n_steps GROUP BY ALL
),
means AS (
    SELECT checkpoint_name, avg(loss) AS loss, avg(accuracy) AS accuracy FROM batches GROUP BY 1
)
SELECT checkpoint_name, count(idx) // 4 AS n_steps, loss, accuracy, count(idx) AS n_rows,
       count(hit) AS n_known, avg(-label_logp) AS row_loss, avg(hit) AS row_accuracy
FROM (SELECT DISTINCT checkpoint_name FROM model_weights)
LEFT JOIN scored USING (checkpoint_name) LEFT JOIN means USING (checkpoint_name)
GROUP BY checkpoint_name, loss, accuracy
"""


def compare_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the best and last checkpoints' predictions on each split, for model selection.

    Similar accuracies can mask many differing predictions. The examples that only one checkpoint
    classifies correctly show whether a difference is more than noise.
    """
    checkpoints = read_checkpoints(spark, MODEL_WEIGHTS.path_in(data_dir), BEST, LAST)
    return evaluate.compare_checkpoints(
        filter_first_epoch(EXAMPLE_SHARDS.load(spark, data_dir)), checkpoints
    )


COMPARE_CHECKPOINTS_SQL = f"""
WITH {sql.network("(SELECT * FROM example_shards WHERE epoch = 0)", BEST, LAST)}
SELECT split, count(*) AS n_rows, count(*) FILTER (b.prediction = l.prediction) AS n_same,
       count(b.hit) AS n_known, count(*) FILTER (b.hit + l.hit = 2) AS both_right,
       count(*) FILTER (b.hit > l.hit) AS only_best_right,
       count(*) FILTER (b.hit < l.hit) AS only_last_right,
       avg(-b.label_logp) AS best_loss, avg(-l.label_logp) AS last_loss
FROM scored b JOIN scored l USING (split, file_no, row_no)
WHERE b.checkpoint_name = 'best' AND l.checkpoint_name = 'last' GROUP BY split
"""


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the best checkpoint's per-merchant test metrics to show long-tail performance.

    Returns one row per merchant in the dictionary, including those never labelled or predicted.
    Recall, precision and loss are null when there are no rows to compute them from.
    """
    test_df = one_pass(EXAMPLE_SHARDS.load(spark, data_dir), TEST)
    predictions = Scorer(_load_best_checkpoint(spark, data_dir)).predict(
        spread(test_df), ["label"]
    )
    outcomes = metrics.outcomes_from_predictions(predictions)
    return metrics.compute_class_metrics(outcomes, MERCHANT_INDEX.load(spark, data_dir))


CLASS_METRICS_SQL = f"""
WITH {sql.BATCH_STEPS_CTES}, {sql.network(_TEST_ROWS, BEST)},
known AS (SELECT * FROM scored WHERE hit IS NOT NULL),
labelled AS (
    SELECT label AS merchant_idx, count(*) AS n, sum(hit) AS hits, avg(-label_logp) AS loss
    FROM known GROUP BY 1
),
predicted AS (SELECT prediction AS merchant_idx, count(*) AS n FROM known GROUP BY 1)
SELECT merchant_idx, merchant_id, coalesce(labelled.n, 0) AS n_labelled,
       coalesce(predicted.n, 0) AS n_predicted, coalesce(hits, 0)::BIGINT AS n_correct,
       n_correct / labelled.n AS recall, n_correct / predicted.n AS precision, loss
FROM merchant_index LEFT JOIN labelled USING (merchant_idx) LEFT JOIN predicted USING (merchant_idx)
"""


def approx_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each checkpoint's loss (within 0.15) and accuracy (within 0.025) from a sample.

    Sampling is deterministic by example id, so the estimates are reproducible. ``n_known`` is
    exact, and small tables are scored in full.
    """
    features_df = JOINED_FEATURES.load(spark, data_dir)
    checkpoints, n_rows = run_concurrently(
        spark,
        lambda: read_checkpoints(spark, MODEL_WEIGHTS.path_in(data_dir)),
        features_df.count,
    )
    estimates = estimate.estimate_metrics(
        select_valid_examples(features_df), checkpoints, about_rows=n_rows
    )
    return _build_checkpoint_table(
        spark, estimates, "n_known bigint, loss double, accuracy double"
    )
