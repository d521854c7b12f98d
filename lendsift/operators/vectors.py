"""Assemble, validate, normalize and index the ``features`` column of a DataFrame."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendsift.functions import vectors
from lendsift.functions.values import first_match, is_floating, quoted
from lendsift.hyperparameters import DEFAULT_HYPERPARAMETERS

FEATURES = "features"


def assemble_features(
    df: DataFrame, columns: Sequence[str], unit_l1: bool = False
) -> DataFrame:
    """Assemble numeric columns into ``features``, dropping rows where any is null or NaN.

    With ``unit_l1``, each vector is scaled to unit L1 norm. Rows with infinite values are then
    dropped as well, and all-zero vectors are left unchanged.
    """
    if not unit_l1:
        return df.dropna(subset=list(columns)).withColumn(
            FEATURES, vectors.assemble_vector(columns)
        )
    return (
        df.filter(all_columns_finite(df.schema, columns))
        .withColumn("_norm", vectors.l1_norm(columns))
        .withColumn(FEATURES, vectors.assemble_normalised(columns, "_norm"))
        .drop("_norm")
    )


def all_columns_finite(schema: StructType, columns: Sequence[str]) -> Column:
    """Return a predicate that is true if none of the numeric columns is null, NaN or infinite."""
    float_columns = [name for name in columns if is_floating(schema[name])]
    conditions = [f"{quoted(name)} IS NOT NULL" for name in columns]
    conditions += [f"abs({quoted(name)}) < double('inf')" for name in float_columns]
    return F.expr(" AND ".join(conditions))


def filter_valid_vectors(df: DataFrame, size: int) -> DataFrame:
    """Return the rows whose feature vector consists of exactly ``size`` finite values."""
    return df.filter(vectors.is_valid_vector(FEATURES, size))


def filter_invalid_vectors(df: DataFrame, size: int) -> DataFrame:
    """Return rows with invalid vectors, adding ``reason``, ``vector_size`` and ``bad_index``."""
    validation_error = vectors.first_validation_error(FEATURES, size).alias("_defect")
    invalid_df = df.filter(~vectors.is_valid_vector(FEATURES, size)).select(
        "*", validation_error
    )
    return invalid_df.select(*df.columns, "_defect.*")


def normalize_features(df: DataFrame, p: float = 1.0) -> DataFrame:
    """Scale feature vectors of any size to unit p-norm, and add their original ``norm``.

    Vectors with norm 0 are left unchanged; rows with non-finite features are dropped.
    """
    return (
        df.filter(vectors.all_finite(FEATURES))
        .withColumn("norm", vectors.norm(FEATURES, p))
        .withColumn(FEATURES, vectors.divide_by_norm(FEATURES, "norm"))
    )


def to_ml_vector(features: Column, size: int, name: str) -> Column:
    """Convert an array to an MLlib vector. Size metadata saves MLlib from inspecting the data."""
    vector = array_to_vector(vectors.require_size(features, size))
    return vector.alias(name, metadata={"ml_attr": {"num_attrs": size}})


@dataclass(frozen=True)
class CategoryIndex:
    """Maps each categorical feature position to its training values, ordered by category index."""

    size: int
    values: Mapping[int, Sequence[float]]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        size: int,
        max_categories: int = DEFAULT_HYPERPARAMETERS.max_categories,
    ) -> "CategoryIndex":
        """Index the values of low-cardinality features: zero first, then in ascending order."""
        if train.isEmpty():
            return cls(size, {position: [] for position in range(size)})
        # Adding zero normalizes -0.0 to 0.0; MLlib would treat them as separate categories.
        features = F.expr(
            f"array({', '.join(f'{FEATURES}[{i}] + 0D' for i in range(size))})"
        )
        indexer = VectorIndexer(maxCategories=max_categories, inputCol="vector")
        mappings = indexer.fit(
            train.select(to_ml_vector(features, size, "vector"))
        ).categoryMaps
        return cls(
            size,
            {i: sorted(mappings[i], key=mappings[i].get) for i in sorted(mappings)},
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace categorical values with their category indices and add ``n_unseen``.

        A value not seen during training maps to the feature's next unused index.
        """
        features = [F.get(FEATURES, position) for position in range(self.size)]
        n_unseen = F.lit(0)
        for position, values in self.values.items():
            cases = [
                (features[position] == value, float(i))
                for i, value in enumerate(values)
            ]
            features[position] = first_match(cases, otherwise=float(len(values)))
            n_unseen += (features[position] == len(values)).cast("int")
        return df.withColumns({FEATURES: F.array(*features), "n_unseen": n_unseen})
