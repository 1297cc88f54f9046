"""Read registrar tables over JDBC."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterbridge.errors import JobError
from rosterbridge.operators.reshape import quoted
from rosterbridge.settings import parse_toml
from rosterbridge.sinks.scratch import materialize
from rosterbridge.sources.schemas import REGISTRAR_TABLES
from rosterbridge.sources.tables import Override

FETCH_SIZE = 10_000


@dataclass(frozen=True)
class DatabaseTable:
    """JDBC source configuration for one registrar table.

    Attributes:
        options: Spark JDBC options: ``url``, ``dbtable`` and, for a large table,
            ``partitionColumn`` with its bounds and ``numPartitions``.
        prefix: the prefix shared by the source column names.
        columns: source names for columns that differ by more than the prefix.
    """

    options: Mapping[str, object] = field(repr=False)
    prefix: str = ""
    columns: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read table ``name``. Term filters and projections are pushed down to the database."""
        reader = spark.read.format("jdbc").options(
            **{"fetchsize": FETCH_SIZE, **self.options}
        )
        return self.conform(reader.load(), name)

    def conform(self, df: DataFrame, name: str) -> DataFrame:
        """Rename and cast the source columns to match the declared schema.

        Databases return column names in upper case and integers as decimals, which would turn
        person ID 123 into ``123.0000000000`` in an import file.
        """
        schema = StructType.fromDDL(REGISTRAR_TABLES[name])
        source_cols = {col.lower(): col for col in df.columns}
        required_cols = [
            self.columns.get(col, self.prefix + col).lower() for col in schema.names
        ]
        missing_cols = [col for col in required_cols if col not in source_cols]
        if missing_cols:
            raise JobError(
                f"The database table for {name} lacks: {', '.join(missing_cols)}"
            )
        return df.select(
            *[
                F.col(quoted(source_cols[col]))
                .cast(target_field.dataType)
                .alias(target_field.name)
                for col, target_field in zip(required_cols, schema)
            ]
        )


def parse_database_tables(config_text: str) -> dict[str, DatabaseTable]:
    """Parse table definitions from TOML: shared ``[options]`` and a ``[tables.<name>]`` per table.

    ``password_variable`` names an environment variable, which keeps secrets out of the config.
    """
    config = parse_toml(config_text)
    shared_options = config.get("options", {})
    if env_var := config.get("password_variable"):
        if env_var not in os.environ:
            raise JobError(f"Set {env_var} to the password of the registrar's database")
        shared_options["password"] = os.environ[env_var]
    unknown_tables = sorted(set(config.get("tables", {})) - set(REGISTRAR_TABLES))
    if unknown_tables:
        raise JobError(
            f"The registrar has no tables called {', '.join(unknown_tables)}"
        )
    return {
        name: DatabaseTable(
            {**shared_options, **table.get("options", {})},
            table.get("prefix", ""),
            table.get("columns", {}),
        )
        for name, table in config.get("tables", {}).items()
    }


def read_registrar(
    spark: SparkSession, config_text: str, terms: Sequence[str] | None = None
) -> dict[str, Override]:
    """Return lazy loaders for the registrar tables in a TOML config, for ``Campus.with_tables``.

    On first use, each table is filtered to the given terms and materialized to shared storage.
    The database is therefore read only once, and all job steps and task retries see the same
    snapshot even as new registrations arrive.
    """
    tables = parse_database_tables(config_text)
    snapshots = {}
    lock = Lock()

    def get_snapshot(name: str) -> DataFrame:
        with lock:
            if name not in snapshots:
                df = tables[name].read(spark, name)
                if terms is not None and "term_code" in df.columns:
                    df = df.filter(F.col("term_code").isin(list(terms)))
                snapshots[name] = materialize(df)
        return snapshots[name]

    return {name: partial(get_snapshot, name) for name in tables}
