"""Load the archive into dimension and fact tables for dashboards.

A dimension member's surrogate key is a hash of its value. Keys are therefore stable regardless of load order, and
facts get their foreign keys without a join, in which the most common card would be a hot key. The final integrity
check reports any hash collision.
"""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from runlens import schema
from runlens.functions.runs import IS_DATED, START_DAY
from runlens.functions.sql import exprs
from runlens.operators import timeline
from runlens.operators.salting import broadcast_if_small
from runlens.plans.run_model import ModelIntegrityError
from runlens.sources.sinks import run_concurrently, create_small_dataframe, write_marked
from runlens.sources.storage import Location
from runlens.sources.tables import read_archive
from runlens.sources.workspace import new_scratch_path, stage

__all__ = ["build_star_schema"]

_DIMENSION_SCHEMA = "member string, member_key bigint"
_DIMENSION_MEMBER_SCHEMA = "dimension string, member string"
_ROOT_SCALAR_COLUMNS = [
    field.name for field in schema.RUN_LOGS if not isinstance(field.dataType, ArrayType)
]


class FactTable(NamedTuple):
    """A fact table definition. ``derive`` builds it from runs, with a natural key for each of its ``dimensions``."""

    derive: Callable[[DataFrame], DataFrame]
    dimensions: tuple[str, ...]


def _build_fact_runs(runs: DataFrame) -> DataFrame:
    day_expr = f"IF({IS_DATED}, date_format({START_DAY}, 'yyyy-MM-dd'), NULL) AS day"
    return runs.selectExpr(*_ROOT_SCALAR_COLUMNS, day_expr).withColumnRenamed(
        "build_id", "build"
    )


def _build_fact_players(runs: DataFrame) -> DataFrame:
    return runs.selectExpr(
        "run_id", "posexplode(players) AS (player_idx, player)"
    ).selectExpr(
        "run_id",
        "player_idx",
        "player.id AS player_id",
        "player.max_potion_slot_count",
        "player.character",
    )


def _build_fact_offers(runs: DataFrame) -> DataFrame:
    offers = timeline.card_choices(
        runs, fields=("card.floor_added_to_deck", "was_picked")
    )
    return offers.withColumnRenamed("card_id", "card")


def _build_fact_relics(runs: DataFrame) -> DataFrame:
    player_relics = runs.selectExpr(
        "run_id", "posexplode(players.relics) AS (player_idx, relics)"
    )
    return player_relics.selectExpr(
        "run_id", "player_idx", "posexplode(relics) AS (relic_idx, held)"
    ).selectExpr("* EXCEPT (held)", "held.floor_added_to_deck", "held.id AS relic")


def _build_fact_rooms(runs: DataFrame) -> DataFrame:
    visits = timeline.explode_floors(runs).selectExpr(
        "run_id", "act", "floor", "posexplode(point.rooms) AS (room_idx, visit)"
    )
    return visits.selectExpr(
        "* EXCEPT (visit)",
        "visit.room_type",
        "visit.turns_taken",
        "visit.model_id AS room",
    )


FACT_TABLES = {
    "fact_runs": FactTable(_build_fact_runs, ("build", "day")),
    "fact_players": FactTable(_build_fact_players, ("character",)),
    "fact_offers": FactTable(_build_fact_offers, ("card",)),
    "fact_relics": FactTable(_build_fact_relics, ("relic",)),
    "fact_rooms": FactTable(_build_fact_rooms, ("room",)),
}
DIMENSIONS = [
    dimension for table in FACT_TABLES.values() for dimension in table.dimensions
]


class StarSchema:
    """The star schema tables in a folder. Each load adds ``load=<n>`` partitions, committed by a ``loads/<n>`` marker."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def read(self, table: str, schema_ddl: str) -> DataFrame:
        """Read the columns in ``schema_ddl`` from a table as of the last committed load."""
        paths = [
            f"{self._folder}/{table}/load={load_id}"
            for load_id in range(self._finished_loads())
        ]
        return (
            self._spark.read.schema(schema_ddl).parquet(*paths)
            if paths
            else create_small_dataframe(self._spark, [], schema_ddl)
        )

    def load(self, runs: DataFrame) -> None:
        """Append the ``runs`` that are not loaded yet. An interrupted load is overwritten by the next one."""
        load_id = self._finished_loads()
        new_runs = self._not_yet_loaded(runs) if load_id else runs
        if load_id and new_runs.isEmpty():
            return
        outputs, member_dfs = {}, [
            create_small_dataframe(
                self._spark,
                [(name, None) for name in DIMENSIONS],
                _DIMENSION_MEMBER_SCHEMA,
            )
        ]
        for name, (derive, dimensions) in FACT_TABLES.items():
            facts = derive(new_runs)
            key_exprs = (
                f"{_surrogate_key_sql(dimension)} AS {dimension}_key"
                for dimension in dimensions
            )
            outputs[name] = facts.selectExpr("*", *key_exprs).drop(*dimensions)
            member_dfs += (
                facts.selectExpr(f"'{dimension}'", dimension)
                for dimension in dimensions
            )
        new_members = (
            reduce(DataFrame.union, member_dfs)
            .distinct()
            .subtract(self._members().drop("member_key"))
        )
        members = stage(
            new_members.selectExpr("*", f"{_surrogate_key_sql('member')} AS member_key")
        )
        outputs |= {
            f"dim_{name}": members.filter(f"dimension = '{name}'").drop("dimension")
            for name in DIMENSIONS
        }
        paths = {name: f"{self._folder}/{name}/load={load_id}" for name in outputs}
        run_concurrently(
            self._spark,
            *(partial(write_marked, df, paths[name]) for name, df in outputs.items()),
        )
        Location(self._spark, f"{self._folder}/loads/{load_id}").touch()

    def usage(self) -> DataFrame:
        """Count facts and runs per dimension member. Raises unless every key matches exactly one member."""
        foreign_keys = (
            self.read(name, f"{dimension}_key bigint, run_id bigint").selectExpr(
                f"'{dimension}'", "*"
            )
            for name, table in FACT_TABLES.items()
            for dimension in table.dimensions
        )
        counts = (
            reduce(DataFrame.union, foreign_keys)
            .toDF("dimension", "member_key", "run_id")
            .groupBy("dimension", "member_key")
            .agg(*exprs("count(*) AS facts", "count(DISTINCT run_id) AS runs"))
        )
        sum_exprs = (
            f"coalesce(sum({name}), 0) AS {name}"
            for name in ("facts", "runs", "members")
        )
        combined = (
            self._members()
            .withColumn("members", F.lit(1))
            .unionByName(counts, allowMissingColumns=True)
        )
        usage = stage(
            combined.groupBy("dimension", "member_key").agg(
                *exprs("max(member) AS member", *sum_exprs)
            )
        )
        if violation := usage.filter("members != 1").first():
            raise ModelIntegrityError(
                f"key {violation.member_key} of {violation.dimension} has {violation.members} members"
            )
        return usage.select("dimension", "member", "member_key", "facts", "runs")

    def _not_yet_loaded(self, runs: DataFrame) -> DataFrame:
        """Exclude loaded runs. Joining on the smaller id set, existing or new, usually avoids shuffling the runs."""
        loaded_ids = self.read("fact_runs", "run_id bigint")
        existing_ids, new_ids = (
            stage(runs.select("run_id").join(loaded_ids, "run_id", how))
            for how in ("semi", "anti")
        )
        ids, how = (
            (existing_ids, "anti")
            if existing_ids.count() < new_ids.count()
            else (new_ids, "semi")
        )
        return runs.join(broadcast_if_small(ids), "run_id", how)

    def _finished_loads(self) -> int:
        return len(Location(self._spark, f"{self._folder}/loads").matching("[0-9]*"))

    def _members(self) -> DataFrame:
        tables = (
            self.read(f"dim_{name}", _DIMENSION_SCHEMA).selectExpr(
                f"'{name}' AS dimension", "*"
            )
            for name in DIMENSIONS
        )
        return reduce(DataFrame.union, tables)


def _surrogate_key_sql(member: str) -> str:
    return f"IF({member} IS NULL, 0, pmod(xxhash64({member}), {2**63 - 1}) + 1)"


def build_star_schema(
    spark: SparkSession, source: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Load the archive, in ``batches``, into five fact and six dimension tables, and return usage counts per member.

    Runs that are already loaded are skipped. Every dimension has a null member with key 0.
    """
    star_schema = StarSchema(spark, output or new_scratch_path(spark))
    runs = read_archive(spark, source)
    for batch in range(batches):
        star_schema.load(runs.filter(F.pmod("run_id", F.lit(batches)) == batch))
    return star_schema.usage()
