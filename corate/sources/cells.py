"""The cell store: a wide-column table kept in long form.

Every version of a cell is a row ``row_key, family, qualifier, value, seq``.
Writes only append; the current value of a cell is the version with the
largest ``seq``, resolved when reading.  Replayed writes append identical
rows and change nothing.  This gives upsert semantics (the last write wins)
on plain Parquet without ``MERGE``.

Tables live at a path, partitioned by ``family`` so that reading one family
prunes the others.  They can also be named in the session catalog as
external tables; dropping a name removes only the catalog entry.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corate.sources.messages import RATING_LOG_SQL

# Table, family and qualifier names of the store and its result tables.
SCORE_TABLE = "userCartoon"
ACTIVITY_TABLE = "userActive"
NEIGHBORS_TABLE = "relativeUsers"
SCORE_FAMILY = "score"
ACTIVITY_FAMILY = "activenum"
ACTIVITY_QUALIFIER = "active"
NEIGHBORS_FAMILY = "relative"
NEIGHBORS_QUALIFIER = "neighbors"

CELL_COLUMNS = ("row_key", "family", "qualifier", "value", "seq")
CELL_KEY = ("row_key", "family", "qualifier")

def cells_from_log(log: DataFrame, family: str = SCORE_FAMILY) -> DataFrame:
    """Rating log rows as score cells: ``(user_id, family, item_id, score_text, seq)``."""
    return log.select(
        F.col("user_id").alias("row_key"),
        F.lit(family).alias("family"),
        F.col("item_id").alias("qualifier"),
        F.col("score_text").alias("value"),
        "seq",
    )


def current_cells(cells: DataFrame) -> DataFrame:
    """The current version of every cell: the row with the largest ``seq``.

    Exact repeats count once.  One shuffle on the cell key, partially
    aggregated before it.
    """
    return cells.groupBy(*CELL_KEY).agg(
        F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq")
    ).select(*CELL_COLUMNS)


def family_cells(cells: DataFrame, family: str) -> DataFrame:
    """Rows of one family (exact text); the filter is pushed to the scan."""
    return cells.where(F.col("family") == F.lit(family))


def family_scan(cells: DataFrame, family: str) -> DataFrame:
    """``row_key, cells``: the current ``(qualifier, value)`` cells of one family per row key.

    The cells are sorted by qualifier in binary order; values are unparsed.
    """
    current = current_cells(family_cells(cells, family))
    return current.groupBy("row_key").agg(
        F.array_sort(F.collect_list(F.struct("qualifier", "value"))).alias("cells")
    )


def lookup_cells(requests: DataFrame, cells: DataFrame, table_name: str) -> DataFrame:
    """Answer single-cell requests against one stored table.

    ``requests`` has ``lookup_id, table_name, row_key, family, qualifier``.
    The answer is ``lookup_id, value``: the current value of the cell whose
    key equals the request exactly, or ``''`` on a miss, for a request to
    another table, or when a key part is null.

    Only the requested cells are resolved: the store is first semi-joined to
    the distinct requested keys, so the latest-version aggregate runs over
    the requested cells alone, and the final join reuses its partitioning.
    """
    wanted = requests.where(F.col("table_name") == F.lit(table_name))
    keys = wanted.select(*CELL_KEY).dropna().distinct()
    current = current_cells(cells.join(keys, list(CELL_KEY), "left_semi"))
    answered = requests.join(current.select(*CELL_KEY, "value"), list(CELL_KEY), "left")
    return answered.select(
        "lookup_id",
        F.when(F.col("table_name") == F.lit(table_name), F.coalesce("value", F.lit("")))
        .otherwise(F.lit(""))
        .alias("value"),
    )


#: Parts into which the span of seq is cut when versions are looked up as of a message.
AS_OF_PARTS = 64


def cells_as_of(requests: DataFrame, cells: DataFrame, parts: int = AS_OF_PARTS) -> DataFrame:
    """``requests`` with ``value`` and ``version_seq``: the version of the cell before the request's ``seq``.

    ``requests`` has ``row_key, family, qualifier, seq`` and other columns of its
    own.  Without an earlier version ``value`` is ``''`` and ``version_seq`` null.

    Versions and requests are sorted together, never paired.  The span of seq is
    cut into ``parts``: within a part each request takes the last version before it,
    or else the last one of the parts before.  So a cell with very many versions or
    requests is shared by several tasks.
    """
    version = F.struct(F.col("seq").alias("version_seq"), F.col("value").alias("value"))
    own = [c for c in requests.columns if c not in (*CELL_KEY, "seq")]
    asked = requests.select(*CELL_KEY, "seq", F.struct(F.lit(True).alias("asks"), *own).alias("request"))
    rows = cells.select(*CELL_KEY, "seq", version.alias("version")).unionByName(asked, allowMissingColumns=True)
    span = cells.agg(F.min("seq").alias("least"), F.max("seq").alias("most")).first()
    width = max(1, ((span["most"] or 0) - (span["least"] or 0)) // parts + 1)
    # Requests come before versions of the same seq, which they must not see.
    part = F.greatest(F.lit(-1), F.least(F.lit(parts), F.floor((F.col("seq") - F.lit(span["least"] or 0)) / width)))
    rows = rows.withColumn("part", part)
    in_order = Window.partitionBy(*CELL_KEY, "part").orderBy("seq", F.col("version").isNotNull())
    rows = rows.withColumn("found", F.last("version", ignorenulls=True).over(in_order))
    lasts = rows.groupBy(*CELL_KEY, "part").agg(F.max("version").alias("last"))
    before = Window.partitionBy(*CELL_KEY).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = lasts.select(*CELL_KEY, "part", F.last("last", ignorenulls=True).over(before).alias("earlier"))
    answered = rows.where(F.col("request.asks")).join(earlier, [*CELL_KEY, "part"], "left")
    answer = F.coalesce("found", "earlier")
    return answered.select(
        *CELL_KEY, "seq", *(F.col("request")[c].alias(c) for c in own),
        F.coalesce(answer["value"], F.lit("")).alias("value"), answer["version_seq"].alias("version_seq"),
    )


@dataclass(frozen=True)
class CellTable:
    """A cell table stored as Parquet at ``path``, partitioned by family.

    ``order`` is the type of ``seq``.  A log without a single number to order it
    can have a struct there, which is compared field by field.
    """

    spark: SparkSession
    path: str
    order: str = "bigint"

    @property
    def schema(self) -> str:
        return f"row_key string, family string, qualifier string, value string, seq {self.order}"

    def exists(self) -> bool:
        try:
            _ = self.spark.read.parquet(self.path).schema
        except AnalysisException:
            return False
        return True

    def create(self) -> "CellTable":
        """Create the table empty; creating an existing table does nothing."""
        empty = self.spark.createDataFrame([], self.schema)
        empty.write.mode("ignore").partitionBy("family").parquet(self.path)
        return self

    def read(self) -> DataFrame:
        """Every stored version, in the cell column order."""
        return self.spark.read.schema(self.schema).parquet(self.path).select(*CELL_COLUMNS)

    def current(self) -> DataFrame:
        return current_cells(self.read())

    def append(self, cells: DataFrame) -> None:
        """Append cell versions, written in parallel from every partition."""
        cells.select(*CELL_COLUMNS).write.mode("append").partitionBy("family").parquet(self.path)

    def overwrite(self, cells: DataFrame) -> None:
        """Replace the whole table with ``cells``; no earlier row survives."""
        cells.select(*CELL_COLUMNS).write.mode("overwrite").partitionBy("family").parquet(self.path)

    def refresh(self) -> None:
        """Drop cached file listings so that later reads see new files."""
        self.spark.catalog.refreshByPath(self.path)

    def register(self, name: str) -> None:
        """Name the table in the session catalog (external; dropping keeps the files)."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} "
            "(row_key STRING, qualifier STRING, value STRING, seq BIGINT, family STRING) "
            f"USING parquet PARTITIONED BY (family) LOCATION '{self.path}'"
        )
        self.spark.sql(f"MSCK REPAIR TABLE {name}")


def table_exists(spark: SparkSession, name: str) -> bool:
    """True when ``name`` is a table in the session catalog."""
    return spark.catalog.tableExists(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Remove ``name`` from the catalog; a missing table is an error.

    Tables are external, so their files stay where they are.
    """
    spark.sql(f"DROP TABLE {name}")


# Reference SQL (DuckDB) over the tables score_cells, lookup_keys and rating_messages.
CURRENT_CELLS_SQL = """
SELECT row_key, family, qualifier, arg_max(value, seq) AS value, max(seq) AS seq
FROM score_cells GROUP BY row_key, family, qualifier
"""

RATINGS_COMPACTION_SQL = CURRENT_CELLS_SQL

CELL_FAMILY_SCAN_SQL = f"""
SELECT row_key, list({{'qualifier': qualifier, 'value': value}} ORDER BY qualifier) AS cells
FROM ({CURRENT_CELLS_SQL}) c WHERE family = '{SCORE_FAMILY}' GROUP BY row_key
"""

CELL_LOOKUP_SQL = f"""
SELECT k.lookup_id,
       CASE WHEN k.table_name = '{SCORE_TABLE}' THEN coalesce(c.value, '') ELSE '' END AS value
FROM lookup_keys k LEFT JOIN ({CURRENT_CELLS_SQL}) c
  ON k.row_key = c.row_key AND k.family = c.family AND k.qualifier = c.qualifier
"""

CELL_UPSERT_SQL = f"""
SELECT user_id AS row_key, '{SCORE_FAMILY}' AS family, item_id AS qualifier,
       arg_max(score_text, seq) AS value, max(seq) AS seq
FROM ({RATING_LOG_SQL}) log GROUP BY user_id, item_id
"""

CELLS_AS_OF_SQL = f"""
SELECT m.seq, m.user_id, m.item_id, coalesce(arg_max(c.value, c.seq), '') AS value, max(c.seq) AS version_seq
FROM (SELECT DISTINCT seq, user_id, item_id FROM ({RATING_LOG_SQL}) l) m
LEFT JOIN score_cells c ON c.family = '{SCORE_FAMILY}' AND c.row_key = m.user_id AND c.qualifier = m.item_id AND c.seq < m.seq
GROUP BY ALL
"""
