"""The description of a network: which features it embeds and which layers follow."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from tillcast.columns import (
    CATEGORY_EMBEDDING_DIMS,
    SET_COLUMN,
    SET_MAX_ITEMS,
    SET_PADDED_LENGTH,
    SET_EMBEDDING_DIM,
    VECTOR_COLUMNS,
)

POOLING_MODES = ("sum", "mean", "max")
LAYER_KINDS = ("linear", "dropout", "relu", "tanh", "sigmoid")


@dataclass(frozen=True)
class CategoryFeature:
    """A code column with an embedding of ``size`` rows. The last row is zero and means unknown."""

    name: str
    width: int
    size: int | None = None


@dataclass(frozen=True)
class SetFeature:
    """A list of class numbers whose first ``kept`` entries are padded, embedded and pooled.

    The last of the ``size`` rows stands for padding and for merchants outside the dictionary. It is
    learned and pooled like any other row unless ``skip_padding`` is set. Several features may read
    the same ``column``, each with an embedding of its own.
    """

    name: str = SET_COLUMN
    width: int = SET_EMBEDDING_DIM
    size: int | None = None
    pooling: str = "sum"
    kept: int = SET_MAX_ITEMS
    padded: int = SET_PADDED_LENGTH
    skip_padding: bool = False
    column: str | None = None

    def __post_init__(self) -> None:
        if self.pooling not in POOLING_MODES:
            raise ValueError(
                f"pooling must be one of {POOLING_MODES}, not {self.pooling!r}"
            )
        if not 0 < self.kept <= self.padded:
            raise ValueError(
                f"{self.name} must keep between 1 and {self.padded} entries"
            )

    @property
    def source(self) -> str:
        return self.column or self.name


@dataclass(frozen=True)
class NumberFeature:
    """A column of the joined table that stands for exactly ``width`` numbers.

    Without a width it is a single number, and a vector that stores nothing then means zero.
    """

    name: str
    width: int | None = None

    def __post_init__(self) -> None:
        if self.width is not None and self.width < 1:
            raise ValueError(f"{self.name} must stand for at least one number")

    @property
    def n_numbers(self) -> int:
        return self.width or 1


@dataclass(frozen=True)
class Layer:
    """One layer. ``name``, ``width`` and ``bias`` describe a linear one, ``rate`` a dropout."""

    kind: str
    name: str | None = None
    width: int | None = None
    bias: bool = True
    rate: float = 0.0

    def __post_init__(self) -> None:
        if self.kind not in LAYER_KINDS:
            raise ValueError(
                f"layer kind must be one of {LAYER_KINDS}, not {self.kind!r}"
            )
        if self.kind == "linear" and not self.name:
            raise ValueError("a linear layer needs a name for its tensors")
        if not 0 <= self.rate < 1:
            raise ValueError(f"dropout rate must lie in [0, 1), not {self.rate}")


def build_mlp_layers(
    hidden: Sequence[int] = (128,), dropout: float = 0.5
) -> tuple[Layer, ...]:
    """Rectified hidden layers with dropout, then an output layer that the data will size."""
    layers = []
    for depth, width in enumerate(hidden):
        layers += [
            Layer("linear", f"fc{depth}", width),
            Layer("relu"),
            Layer("dropout", rate=dropout),
        ]
    return (*layers, Layer("linear", f"fc{len(hidden)}"))


@dataclass(frozen=True)
class Network:
    """Category vectors, pooled sets and numbers, side by side, feeding a list of layers.

    The last layer gives one score per class, and a log-softmax always follows it. Embedding sizes
    and the class count depend on the data, and :meth:`sized` fills them in.
    """

    categories: tuple[CategoryFeature, ...] = tuple(
        CategoryFeature(name, width) for name, width in CATEGORY_EMBEDDING_DIMS.items()
    )
    sets: tuple[SetFeature, ...] = (SetFeature(),)
    numbers: tuple[NumberFeature, ...] = tuple(map(NumberFeature, VECTOR_COLUMNS))
    layers: tuple[Layer, ...] = build_mlp_layers()

    def __post_init__(self) -> None:
        if not self.layers or self.layers[-1].kind != "linear":
            raise ValueError("the last layer must be linear: it gives the class scores")
        if not all(layer.width for layer in self.linear_layers[:-1]):
            raise ValueError("every hidden linear layer needs a width")
        names = [part.name for part in (*self.embeddings, *self.linear_layers)]
        if len(set(names)) < len(names):
            raise ValueError(
                f"features and linear layers need distinct names, got {names}"
            )

    @property
    def embeddings(self) -> tuple[CategoryFeature | SetFeature, ...]:
        return (*self.categories, *self.sets)

    @property
    def n_numbers(self) -> int:
        return sum(feature.n_numbers for feature in self.numbers)

    @property
    def id_columns(self) -> dict[str, str]:
        """The code and set columns that the network reads, with their types."""
        codes = {feature.name: "bigint" for feature in self.categories}
        return codes | {feature.source: "array<bigint>" for feature in self.sets}

    @property
    def source_columns(self) -> list[str]:
        """The columns of an example that the network reads."""
        return [*self.id_columns, *(["numeric_features"] if self.numbers else [])]

    @property
    def joined_columns(self) -> list[str]:
        """The columns of a joined table from which the network's examples are made."""
        return [
            "idx",
            *[feature.name for feature in self.numbers],
            *self.id_columns,
            "label",
        ]

    @property
    def linear_layers(self) -> tuple[Layer, ...]:
        return tuple(layer for layer in self.layers if layer.kind == "linear")

    @property
    def input_size(self) -> int:
        return sum(feature.width for feature in self.embeddings) + self.n_numbers

    @property
    def n_classes(self) -> int | None:
        return self.layers[-1].width

    def embedding_shapes(self) -> dict[str, tuple[int, int]]:
        return {
            feature.name: (feature.size, feature.width) for feature in self.embeddings
        }

    def layer_shapes(self) -> dict[str, tuple[int, int]]:
        shapes, fan_in = {}, self.input_size
        for layer in self.linear_layers:
            shapes[f"{layer.name}_weight"] = (layer.width, fan_in)
            if layer.bias:
                shapes[f"{layer.name}_bias"] = (layer.width, 1)
            fan_in = layer.width
        return shapes

    def shapes(self) -> dict[str, tuple[int, int]]:
        """Row count and row length of every tensor, by name."""
        return self.embedding_shapes() | self.layer_shapes()

    def sized(self, vocab_sizes: Mapping[str, int], n_classes: int) -> Network:
        """This network with the given category vocabularies and number of classes."""
        return replace(
            self,
            categories=tuple(
                replace(f, size=vocab_sizes[f.name]) for f in self.categories
            ),
            sets=tuple(replace(f, size=n_classes + 1) for f in self.sets),
            layers=(*self.layers[:-1], replace(self.layers[-1], width=n_classes)),
        )

    def unsized(self) -> Network:
        """This network without what :meth:`sized` fills in."""
        return replace(
            self,
            categories=tuple(replace(f, size=None) for f in self.categories),
            sets=tuple(replace(f, size=None) for f in self.sets),
            layers=(*self.layers[:-1], replace(self.layers[-1], width=None)),
        )

    def require_classes(self, n_merchants: int | None) -> None:
        """Fail if a dictionary of that size, when it is known, cannot be this model's."""
        if n_merchants not in (None, self.n_classes):
            raise ValueError(
                f"the model has {self.n_classes} classes, the data {n_merchants}"
            )

    def with_pooling(self, mode: str) -> Network:
        return replace(self, sets=tuple(replace(f, pooling=mode) for f in self.sets))

    def to_dict(self) -> dict:
        return asdict(self)

    @classmethod
    def from_dict(cls, saved: Mapping) -> Network:
        """Read a saved description. One that lists no ``numbers`` takes the usual 13."""
        numbers = saved.get("numbers", map(asdict, cls.numbers))
        return cls(
            categories=tuple(CategoryFeature(**entry) for entry in saved["categories"]),
            sets=tuple(SetFeature(**entry) for entry in saved["sets"]),
            numbers=tuple(NumberFeature(**entry) for entry in numbers),
            layers=tuple(Layer(**entry) for entry in saved["layers"]),
        )
