"""The metadata stored in a table's version files."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql.types import StructField, StructType


class LoadId(NamedTuple):
    """An idempotency key that distinguishes a retry from a new write. Steps with the same name commit in order."""

    name: str
    step: int = 0


class Layer(NamedTuple):
    """A layer of Parquet data: ``paths`` hold rows, and the delete keys in ``hiding`` mask rows in earlier layers."""

    paths: tuple[str, ...] = ()
    hiding: tuple[str, ...] = ()


@dataclass(frozen=True)
class Version:
    """An immutable table snapshot. Its methods build the next snapshot, which is committed by ``Table.publish``.

    Each update by ``key`` adds an entry to ``layers``; ``hiding_keys`` is an upper bound on their total delete keys.
    ``loads`` holds the last step of each applied load, and ``tombstones`` hold the key and ``sequence`` number of
    deletes. Writers need both to detect duplicate or late-arriving writes; readers need neither. ``view`` is the
    name of the catalog view.
    """

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    layers: tuple[Layer, ...] = (Layer(),)
    key: str | None = None
    hiding_keys: int = 0
    sequence: str | None = None
    tombstones: tuple[str, ...] = ()
    loads: Mapping[str, int] = field(default_factory=dict)
    view: str | None = None

    @classmethod
    def from_json(cls, text: str) -> "Version":
        manifest = json.loads(text)
        # Legacy tables that predate layers store only a list of paths.
        layers = manifest.get("layers") or [[manifest.pop("paths")]]
        parsed_fields = {
            "schema": StructType.fromJson(manifest["schema"]),
            "layers": tuple(Layer(*map(tuple, layer)) for layer in layers),
            "tombstones": tuple(manifest["tombstones"]),
        }
        return cls(**manifest | parsed_fields)

    def to_json(self) -> str:
        return json.dumps(vars(self) | {"schema": self.schema.jsonValue()})

    @property
    def paths(self) -> tuple[str, ...]:
        """The data paths of all layers, including those that hold superseded rows."""
        return tuple(path for layer in self.layers for path in layer.paths)

    @property
    def hiding(self) -> tuple[str, ...]:
        """The delete key paths of all layers."""
        return tuple(path for layer in self.layers for path in layer.hiding)

    @property
    def key_schema(self) -> StructType:
        return StructType([self.schema[self.key]])

    def has(self, load_id: LoadId) -> bool:
        return self.loads.get(load_id.name, -1) >= load_id.step

    def emptied(self, schema: StructType) -> "Version":
        """Return an empty version with the given schema and no load history or tombstones."""
        return Version(self.number, schema.toNullable(), view=self.view)

    def rewritten(self, paths: Sequence[str]) -> "Version":
        """Return a version with a single layer containing the rewritten data at ``paths``."""
        return replace(self, layers=(Layer(tuple(paths)),), hiding_keys=0)

    def only_rows_of(self, indices: Sequence[int]) -> "Version":
        """Return a version with data from only the layers at ``indices``. Delete keys from all layers still apply."""
        layers = (
            layer if index in indices else Layer((), layer.hiding)
            for index, layer in enumerate(self.layers)
        )
        return replace(self, layers=tuple(layers))

    def with_columns(self, columns: Iterable[StructField]) -> "Version":
        """Append any missing columns to the schema. Existing rows read them as null and are not rewritten."""
        fields = {column.name: column for column in self.schema}
        for column in StructType(list(columns)).toNullable():
            existing = fields.setdefault(column.name, column)
            if existing.dataType != column.dataType or existing.metadata.get(
                "dim"
            ) not in (None, column.metadata.get("dim")):
                raise ValueError(
                    f"the table has a column {column.name} of another type or vector length"
                )
        return replace(self, schema=StructType(list(fields.values())))

    def with_rows(
        self, paths: Sequence[str], load_id: LoadId | None = None
    ) -> "Version":
        """Add Parquet data paths to the last layer and record ``load_id``, if given, as applied."""
        *earlier_layers, last_layer = self.layers
        loads = {**self.loads, load_id.name: load_id.step} if load_id else self.loads
        return replace(
            self,
            layers=(
                *earlier_layers,
                last_layer._replace(paths=(*last_layer.paths, *paths)),
            ),
            loads=loads,
        )

    def with_tombstones(self, paths: Sequence[str], sequence_column: str) -> "Version":
        """Add the tombstones at ``paths``, whose order is defined by ``sequence_column``."""
        return replace(
            self, tombstones=(*self.tombstones, *paths), sequence=sequence_column
        )
