"""Encode string columns by frequency rank: 0 is the most frequent, with ties in code point order.

Dictionaries for free-text columns grow with the data, so they are stored as DataFrames and their
measured size determines the lookup strategy. MLlib's StringIndexer would hold every value in the
memory of a single process.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendsift.functions.values import any_of, quoted
from lendsift.operators.joins import join_on_key
from lendsift.operators.ordering import ROW_INDEX, add_row_index
from lendsift.sources.locations import Location
from lendsift.sources.workspace import materialize

ENTRY_SCHEMA = "column_name string, category string, n_rows bigint, code bigint"

# Estimated memory overhead per entry, excluding the string itself.
ENTRY_OVERHEAD_BYTES = 96
# Dictionaries up to this size (about 75 short values) are inlined in the query as literals.
LITERAL_BYTES = 8 << 10
# Memory limit for one codebook's dictionaries, whether broadcast or held in a single task.
MEMORY_BUDGET_BYTES = 64 << 20
# When a dictionary exceeds the budget, only values up to this length are broadcast.
SHORT_TEXT_BYTES = 160


def code_column(column: str) -> str:
    """Return the name of the encoded output column for a string column."""
    return f"{column}_facto"


def count_categories(
    df: DataFrame, columns: Sequence[str], cascade: bool = False
) -> DataFrame:
    """Compute ``n_rows`` per ``column_name`` and ``category`` in one pass, including nulls.

    With ``cascade``, a row's values are counted only up to its first null, as if the columns were
    processed in order and rows with a null were dropped at each step.
    """
    values = F.array(*columns)
    if cascade:
        null_cases = (
            f"WHEN {quoted(name)} IS NULL THEN {index}"
            for index, name in enumerate(columns)
        )
        values = F.slice(
            values, 1, F.expr(f"CASE {' '.join(null_cases)} ELSE {len(columns)} END")
        )
    column_name = F.get(F.lit(list(columns)), "place").alias("column_name")
    return (
        df.select(F.posexplode(values).alias("place", "category"))
        .groupBy("place", "category")
        .agg(F.count("*").alias("n_rows"))
        .select(column_name, "category", "n_rows")
    )


@dataclass(frozen=True)
class DictionarySize:
    """Cardinality and estimated memory size of one column's dictionary."""

    n_values: int = 0
    n_bytes: int = 0


@dataclass(frozen=True)
class Codebook:
    """Encoding dictionaries for several string columns, stored in one ``ENTRY_SCHEMA`` DataFrame.

    ``short_lists`` holds local copies of dictionaries within ``LITERAL_BYTES``, ordered by code.
    """

    entries: DataFrame
    sizes: Mapping[str, DictionarySize]
    short_lists: Mapping[str, Sequence[str]]
    memory_budget: int = MEMORY_BUDGET_BYTES

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        cascade: bool = False,
        memory_budget: int = MEMORY_BUDGET_BYTES,
    ) -> "Codebook":
        """Assign a code to every non-null value found by ``count_categories``."""
        counts = count_categories(df, columns, cascade).filter(F.isnotnull("category"))
        counts = materialize(counts, "category_counts")
        sizes = _measure_dictionary_sizes(counts, columns)
        entries = _assign_codes(counts, sizes, memory_budget)
        return cls(
            entries, sizes, _collect_small_dictionaries(counts, sizes), memory_budget
        )

    def encode(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        """Add a code column per input column, keeping all rows. Null and unseen values map to null.

        Small dictionaries are inlined as literal maps, most frequent value first. A dictionary
        within its share of the memory budget is broadcast. For larger ones, the most frequent values
        are broadcast, which covers nearly all rows; only unmatched rows go through a shuffle join.
        """
        columns = list(self.sizes if columns is None else columns)
        encoded = self._join_codes(
            df, [name for name in columns if name not in self.short_lists]
        )
        if literal_cols := [name for name in columns if name in self.short_lists]:
            codes = (
                _encode_with_literal_map(self.short_lists[name], name)
                for name in literal_cols
            )
            # With a plain projection, every downstream filter on the codes would repeat the lookups.
            encoded = encoded.select("*", F.inline(F.array(F.struct(*codes))))
        return encoded.selectExpr(
            *map(quoted, [*df.columns, *map(code_column, columns)])
        )

    def fill_unknown(self, encoded: DataFrame) -> DataFrame:
        """Fill the null codes left by ``encode`` with each column's next unused code."""
        unknown_codes = {
            code_column(name): size.n_values for name, size in self.sizes.items()
        }
        return encoded.fillna(
            {
                name: unknown_codes[name]
                for name in unknown_codes.keys() & encoded.columns
            }
        )

    def as_doubles(self, encoded: DataFrame) -> DataFrame:
        """Cast the code columns to double to match MLlib's StringIndexer output."""
        code_cols = map(code_column, self.sizes)
        return encoded.withColumns(
            {name: F.col(name).cast("double") for name in code_cols}
        )

    def save(self, directory: Location) -> None:
        self.entries.write.parquet((directory / "entries").path)
        sizes = {name: asdict(size) for name, size in self.sizes.items()}
        (directory / "summary.json").write_json(
            {"sizes": sizes, "short_lists": self.short_lists}
        )

    @classmethod
    def load(cls, directory: Location) -> "Codebook":
        summary = (directory / "summary.json").read_json()
        sizes = {
            name: DictionarySize(**size) for name, size in summary["sizes"].items()
        }
        return cls(
            (directory / "entries").read_table(ENTRY_SCHEMA),
            sizes,
            summary["short_lists"],
        )

    def _join_codes(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        column_budget = self.memory_budget // max(len(columns), 1)
        top_n = column_budget // (SHORT_TEXT_BYTES + ENTRY_OVERHEAD_BYTES)
        remaining_lookups = {}
        for name in columns:
            code_col = code_column(name)
            lookup = self.entries.filter(F.col("column_name") == name).select(
                F.col("category").alias(name), F.col("code").alias(code_col)
            )
            if self.sizes[name].n_bytes > column_budget:
                can_broadcast = (F.col(code_col) < top_n) & (
                    F.octet_length(name) <= SHORT_TEXT_BYTES
                )
                lookup, remaining_lookups[name] = lookup.filter(
                    can_broadcast
                ), lookup.filter(~can_broadcast)
            df = df.join(F.broadcast(lookup), name, "left")
        return (
            _encode_remaining_with_join(df, remaining_lookups)
            if remaining_lookups
            else df
        )


def compare_codebooks(train: Codebook, test: Codebook) -> DataFrame:
    """Compare category counts and codes across codebooks, classifying each in ``verdict``."""

    def rename_for_split(codebook: Codebook, split: str) -> DataFrame:
        return codebook.entries.withColumnsRenamed(
            {"n_rows": f"n_{split}", "code": f"{split}_code"}
        )

    joined = rename_for_split(train, "train").join(
        rename_for_split(test, "test"), ["column_name", "category"], "full"
    )
    change_type = (
        F.when(F.isnull("test_code"), "train_only")
        .when(F.isnull("train_code"), "test_only")
        .when(F.col("train_code") == F.col("test_code"), "same")
        .otherwise("moved")
    )
    return joined.fillna(0, ["n_train", "n_test"]).select(
        "column_name",
        "category",
        "n_train",
        "n_test",
        "train_code",
        "test_code",
        change_type.alias("verdict"),
    )


def _measure_dictionary_sizes(
    counts: DataFrame, columns: Sequence[str]
) -> dict[str, DictionarySize]:
    entry_bytes = F.octet_length("category") + ENTRY_OVERHEAD_BYTES
    totals = (
        counts.groupBy("column_name").agg(F.count("*"), F.sum(entry_bytes)).collect()
    )
    sizes = {
        name: DictionarySize(n_values, n_bytes) for name, n_values, n_bytes in totals
    }
    return {name: sizes.get(name, DictionarySize()) for name in columns}


def _collect_small_dictionaries(
    counts: DataFrame, sizes: Mapping[str, DictionarySize]
) -> dict[str, list[str]]:
    dictionaries = {
        name: [] for name, size in sizes.items() if size.n_bytes <= LITERAL_BYTES
    }
    # Invalid UTF-8 can't round-trip through a Python string, so such columns fall back to a join.
    entries = counts.filter(
        F.col("column_name").isin(list(dictionaries)) & F.is_valid_utf8("category")
    )
    for entry in sorted(
        entries.collect(), key=lambda entry: (-entry.n_rows, entry.category)
    ):
        dictionaries[entry.column_name].append(entry.category)
    return {
        name: values
        for name, values in dictionaries.items()
        if len(values) == sizes[name].n_values
    }


def _assign_codes(
    counts: DataFrame, sizes: Mapping[str, DictionarySize], memory_budget: int
) -> DataFrame:
    """Rank small dictionaries with a window function and large ones with a distributed sort."""
    order = [F.desc("n_rows"), F.asc("category")]
    if sum(size.n_bytes for size in sizes.values()) <= memory_budget:
        position = F.row_number().over(
            Window.partitionBy("column_name").orderBy(*order)
        )
        return counts.withColumn("code", position.cast("bigint") - 1)

    start_offsets, position = [], 1
    for name in sorted(sizes):
        start_offsets += [F.lit(name), F.lit(position)]
        position += sizes[name].n_values
    code = F.col(ROW_INDEX) - F.create_map(*start_offsets)[F.col("column_name")]
    return add_row_index(counts, ["column_name", *order]).select(
        *counts.columns, code.alias("code")
    )


def _encode_with_literal_map(values: Sequence[str], column: str) -> Column:
    # Spark constant-folds the JSON into a map; separate literals would cost one JVM call each.
    codes_json = json.dumps({value: code for code, value in enumerate(values)})
    code_map = F.from_json(F.lit(codes_json), "map<string, bigint>")
    return code_map[F.col(column)].alias(code_column(column))


def _encode_remaining_with_join(
    encoded: DataFrame, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    is_unmatched = any_of(
        F.isnotnull(name) & F.isnull(code_column(name)) for name in lookups
    )
    unmatched = encoded.filter(is_unmatched)
    for name, lookup in lookups.items():
        code_col = code_column(name)
        unmatched = join_on_key(
            unmatched, lookup.withColumnRenamed(code_col, "_code"), name, "left"
        )
        unmatched = unmatched.withColumn(code_col, F.coalesce(code_col, "_code")).drop(
            "_code"
        )
    return encoded.filter(~is_unmatched).unionByName(unmatched)
