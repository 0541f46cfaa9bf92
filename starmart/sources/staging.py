"""The eight staging tables of the ratings warehouse and the extra inputs.

Each table has a fixed schema; nothing is inferred from files.  Fields in
raw CSV files bind by position in the declared column order, and string
columns carry a length limit in characters that a load must enforce
(strings are never cut).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LONG, INT, STR = T.LongType(), T.IntegerType(), T.StringType()
TS, DATE = T.TimestampNTZType(), T.DateType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


STAGING_SCHEMAS: dict[str, T.StructType] = {
    "age_group": _schema(("id", LONG), ("name", STR)),
    "genres": _schema(("id", LONG), ("name", STR)),
    "movies": _schema(("id", LONG), ("title", STR), ("release_year", STR)),
    "genres_movies": _schema(("id", LONG), ("movie_id", LONG), ("genre_id", LONG)),
    "occupations": _schema(("id", LONG), ("name", STR)),
    "users": _schema(("id", LONG), ("age", LONG), ("gender", STR), ("zip_code", STR),
                     ("occupation_id", LONG)),
    "ratings": _schema(("id", LONG), ("user_id", LONG), ("movie_id", LONG), ("rating", INT),
                       ("rated_at", TS)),
    "tags": _schema(("id", LONG), ("user_id", LONG), ("movie_id", LONG), ("tags", STR),
                    ("created_at", TS)),
}

# Length limits in characters of the bounded text columns (VARCHAR(n) / CHAR(n)).
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "age_group": {"name": 45},
    "genres": {"name": 255},
    "movies": {"title": 255, "release_year": 4},
    "occupations": {"name": 255},
    "users": {"gender": 1, "zip_code": 255},
    "tags": {"tags": 4000},
}

# Declared foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("genres_movies", "movie_id", "movies", "id"),
    ("genres_movies", "genre_id", "genres", "id"),
    ("users", "age", "age_group", "id"),
    ("users", "occupation_id", "occupations", "id"),
    ("ratings", "user_id", "users", "id"),
    ("ratings", "movie_id", "movies", "id"),
    ("tags", "user_id", "users", "id"),
    ("tags", "movie_id", "movies", "id"),
]

EXTRA_SCHEMAS: dict[str, T.StructType] = {
    "user_snapshots": _schema(("id", LONG), ("age", LONG), ("gender", STR), ("zip_code", STR),
                              ("occupation_id", LONG), ("snapshot_date", DATE)),
    "club_ratings": STAGING_SCHEMAS["ratings"],
    "landing_records": _schema(("file_name", STR), ("record_no", LONG), ("record", STR)),
    "delivery_records": _schema(("folder", STR), ("file_name", STR), ("record_no", LONG), ("record", STR)),
}

STAGING_TABLES = list(STAGING_SCHEMAS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table ``<root>/<name>.parquet`` with its fixed schema."""
    schema = STAGING_SCHEMAS.get(name) or EXTRA_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


@dataclass
class Staging:
    """The staging tables as lazy DataFrames.

    Build it from stored tables with :meth:`read`, or from any DataFrames
    (for example freshly parsed uploads) with the constructor.
    """

    age_group: DataFrame
    genres: DataFrame
    movies: DataFrame
    genres_movies: DataFrame
    occupations: DataFrame
    users: DataFrame
    ratings: DataFrame
    tags: DataFrame
    ratings_are_distinct: bool = False

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Staging":
        return cls(**{n: read_table(spark, root, n) for n in STAGING_TABLES})

    def replace(self, ratings_are_distinct: bool = False, **tables: DataFrame) -> "Staging":
        current = {n: getattr(self, n) for n in STAGING_TABLES}
        current.update(tables)
        return Staging(**current, ratings_are_distinct=ratings_are_distinct)

    def with_stored_distinct_ratings(self, folder: str | None = None) -> "Staging":
        """This staging set with its ratings deduplicated once and stored.

        Several parts of the star read the distinct ratings with different
        columns, so Spark cannot reuse one deduplication shuffle for all of
        them; storing the result once (in ``folder``, which the caller owns,
        or else in the session's work folder) makes every later use a scan
        of the columns it needs.
        """
        from starmart.session import scratch_path
        distinct = self.distinct_ratings
        spark = distinct.sparkSession
        path = f"{(folder or scratch_path(spark, 'star-build')).rstrip('/')}/ratings_distinct"
        distinct.write.mode("overwrite").parquet(path)
        stored = spark.read.schema(STAGING_SCHEMAS["ratings"]).parquet(path)
        return self.replace(ratings=stored, ratings_are_distinct=True)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def distinct_ratings(self) -> DataFrame:
        """Ratings with re-delivered copies removed.

        Rows that share an id are equal in every column, so deduplicating on
        the id alone is exact; it shuffles on the id, which spreads evenly
        even when one movie or one user holds a large share of the rows.
        Nearly all ids are different, so the rows are shuffled first: looking
        for copies in each input file would hold all its rows in memory.
        """
        if self.ratings_are_distinct:
            return self.ratings
        return self.ratings.repartition("id").dropDuplicates(["id"])

    @cached_property
    def distinct_tags(self) -> DataFrame:
        """Tags with re-delivered copies removed (rows sharing an id are equal)."""
        return self.tags.dropDuplicates(["id"])
