"""Address resolution for input layers."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import SparkSession

from dwellgrid.sources.files import HadoopFolder

# Listed in lookup order.
FILE_FORMATS = ("parquet", "orc", "json", "csv")
CATALOG_TABLE, SAVED_RESULT = "table", "saved"


class Address(NamedTuple):
    """A layer's location: a file format and path, a catalog table, or a job's output folder."""

    kind: str
    place: str

    @classmethod
    def parse(cls, text: str) -> "Address":
        """Parse ``orc:/path``, ``table:name``, ``saved:/folder`` or a path such as ``/a/b.csv``."""
        kind, _, location = text.partition(":")
        if kind in (*FILE_FORMATS, CATALOG_TABLE, SAVED_RESULT):
            return cls(kind, location)
        if (extension := text.rstrip("/").rpartition(".")[2]) in FILE_FORMATS:
            return cls(extension, text.rstrip("/"))
        raise ValueError(f"{text} names no format; write it as in parquet:{text}")

    def fingerprint(self, spark: SparkSession) -> str:
        """Return the address, plus the size and modification time if it is a single file."""
        stamp = (
            HadoopFolder(spark, self.place).file_stamp()
            if self.kind in FILE_FORMATS
            else ""
        )
        return f"{self.kind}:{self.place} {stamp}".strip()


@dataclass(frozen=True)
class Layers:
    """Input locations: a default ``folder`` and per-layer overrides in ``addresses``."""

    folder: str | None = None
    addresses: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, inputs: "Inputs", **addresses: str) -> "Layers":
        """Build ``Layers`` from ``inputs``, applying the given address overrides."""
        layers = inputs if isinstance(inputs, Layers) else cls(str(inputs))
        return cls(layers.folder, {**layers.addresses, **addresses})


# Job inputs: one folder containing all layers, or an address per layer.
Inputs = str | Layers


def resolve_address(spark: SparkSession, inputs: Inputs, name: str) -> Address:
    """A layer's own address, or else the entry of the folder such as ``pings.parquet``."""
    layers = Layers.of(inputs)
    if name in layers.addresses:
        return Address.parse(layers.addresses[name])
    if layers.folder is None:
        raise FileNotFoundError(f"no address for layer {name}")
    folder = HadoopFolder(spark, layers.folder)
    for file_format in FILE_FORMATS:
        if folder.has(f"{name}.{file_format}"):
            return Address(file_format, folder.child(f"{name}.{file_format}"))
    raise FileNotFoundError(
        f"no layer {name} in {folder.path} as any of {', '.join(FILE_FORMATS)}"
    )
