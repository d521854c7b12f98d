"""Preprocess raw rows into labels and L1-normalised features, using training-set encodings."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructType

from lendsift import schemas
from lendsift.functions.values import first_match, is_finite
from lendsift.functions.vectors import l1_norm, assemble_normalised
from lendsift.operators.categories import Codebook, code_column
from lendsift.operators.completeness import is_incomplete, keep_complete_rows
from lendsift.operators.labels import label_from_code
from lendsift.operators.vectors import FEATURES, assemble_features
from lendsift.sources.locations import Location

BLOCKED_BY = "blocked_by"


@dataclass(frozen=True)
class Layout:
    """A table's columns grouped by role. All lists are in schema order."""

    keys: list[str]
    numbers: list[str]
    texts: list[str]
    target: str
    delivered: list[str]

    @classmethod
    def of(
        cls,
        schema: StructType,
        target: str = schemas.STATUS,
        row_key: str = schemas.ROW_ID,
        client_key: str = schemas.APPLICANT_ID,
    ) -> "Layout":
        """Infer column roles from their data types.

        Either key may be absent. The row key is generated by a loader, so it is excluded from
        the source columns (``delivered``) used in the completeness check.
        """
        keys = [name for name in schema.names if name in (row_key, client_key)]
        text_cols = [name for name in schemas.text_columns(schema) if name not in keys]
        if target not in text_cols:
            raise ValueError(
                f"the target {target!r} must be one of the text columns {text_cols}"
            )
        numeric_cols = [
            field.name
            for field in schema
            if isinstance(field.dataType, (NumericType, BooleanType))
            and field.name not in keys
        ]
        return cls(
            keys,
            numeric_cols,
            text_cols,
            target,
            [name for name in schema.names if name != row_key],
        )

    @property
    def categories(self) -> list[str]:
        """The categorical feature columns, excluding the target to prevent label leakage."""
        return [name for name in self.texts if name != self.target]

    @property
    def feature_names(self) -> list[str]:
        return self.numbers + [code_column(name) for name in self.categories]

    def role_of(self, column: str) -> str:
        roles = {
            "key": self.keys,
            "target": [self.target],
            "category": self.categories,
            "number": self.numbers,
        }
        return next(
            (role for role, columns in roles.items() if column in columns), "unused"
        )

    def describe(self) -> dict[str, list[str]]:
        """Return the ordered feature names and the source columns not used as features."""
        excluded = [
            name
            for name in self.delivered
            if name not in self.numbers + self.categories
        ]
        return {"feature_names": self.feature_names, "left_out": excluded}


@dataclass(frozen=True)
class Preparation:
    """A column layout and its fitted encodings, applied identically to training and new data."""

    layout: Layout
    codebook: Codebook

    @classmethod
    def fit(cls, train: DataFrame, layout: Layout | None = None) -> "Preparation":
        layout = layout or Layout.of(train.schema)
        complete_df = keep_complete_rows(train, layout.delivered)
        return cls(layout, Codebook.fit(complete_df, layout.texts, cascade=True))

    def apply(self, df: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
        """Return ``passthrough_cols``, the keys, ``label`` and ``features`` for valid rows.

        Use ``outcomes`` to see why the other rows are dropped.
        """
        target_code = code_column(self.layout.target)
        encoded_df = self.codebook.encode(keep_complete_rows(df, self.layout.delivered))
        labelled_df = encoded_df.filter(F.isnotnull(target_code))
        features_df = assemble_features(
            labelled_df, self.layout.feature_names, unit_l1=True
        )
        return features_df.select(
            *passthrough_cols, *self.layout.keys, label_from_code(target_code), FEATURES
        )

    def add_features(self, df: DataFrame) -> DataFrame:
        """Add ``blocked_by`` and ``features`` to every row; the target is not required.

        ``blocked_by`` names the first feature column containing a null, a non-finite number or
        an unseen category. Such rows get an all-zero feature vector.
        """
        layout = self.layout
        is_invalid = {name: ~is_finite(name) for name in layout.numbers}
        is_invalid |= {name: F.isnull(code_column(name)) for name in layout.categories}
        first_invalid = first_match(
            (is_invalid[name], name) for name in layout.delivered if name in is_invalid
        )
        features = F.when(
            F.isnull(BLOCKED_BY), assemble_normalised(layout.feature_names, "_norm")
        )
        zeros = F.array_repeat(F.lit(0.0), len(layout.feature_names))
        return (
            self.codebook.encode(df, layout.categories)
            .withColumns(
                {BLOCKED_BY: first_invalid, "_norm": l1_norm(layout.feature_names)}
            )
            .select(*df.columns, BLOCKED_BY, features.otherwise(zeros).alias(FEATURES))
        )

    def add_label(self, df: DataFrame) -> DataFrame:
        """Add ``label``, which is null if the row is incomplete or its target can't be encoded."""
        is_complete = ~is_incomplete(df.schema, self.layout.delivered)
        label = F.when(
            is_complete, label_from_code(code_column(self.layout.target))
        ).alias("label")
        return self.codebook.encode(df, [self.layout.target]).select(*df.columns, label)

    def outcomes(self, df: DataFrame) -> DataFrame:
        """Add ``outcome`` (the first failed ``apply`` check, or "kept") and its ``column_name``."""
        checks = [(is_incomplete(df.schema, self.layout.delivered), "incomplete", None)]
        for name in self.layout.texts:
            checks.append((F.isnull(name), "null_text", name))
            checks.append((F.isnull(code_column(name)), "unseen_text", name))
        checks += [
            (~is_finite(name), "bad_number", name) for name in self.layout.numbers
        ]
        checks.append((F.lit(True), "kept", None))

        conditions, outcomes, column_names = zip(*checks)
        failed_check = first_match(
            (condition, index) for index, condition in enumerate(conditions)
        )

        def get_for_failed_check(values: Sequence[str | None]) -> Column:
            return F.get(F.lit(list(values)), "_failed_test")

        return (
            self.codebook.encode(df)
            .withColumn("_failed_test", failed_check)
            .select(
                *df.columns,
                get_for_failed_check(outcomes).alias("outcome"),
                get_for_failed_check(column_names).alias("column_name"),
            )
        )

    def save(self, directory: Location) -> None:
        self.codebook.save(directory / "codebook")
        (directory / "layout.json").write_json(asdict(self.layout))

    @classmethod
    def load(cls, directory: Location) -> "Preparation":
        layout = Layout(**(directory / "layout.json").read_json())
        return cls(layout, Codebook.load(directory / "codebook"))


def require_same_schema(train: DataFrame, test: DataFrame) -> None:
    """Raise ``ValueError`` if the train and test columns differ in name, order or type."""
    if train.dtypes != test.dtypes:
        raise ValueError(
            f"train has the columns {train.dtypes}, but test has {test.dtypes}"
        )


def factorise(df: DataFrame) -> DataFrame:
    """Encode all text columns by frequency rank in ``df``, dropping rows where any is null."""
    text_cols = schemas.text_columns(df.schema)
    if not text_cols:
        return df
    codebook = Codebook.fit(df, text_cols, cascade=True)
    return codebook.as_doubles(codebook.encode(df.dropna(subset=text_cols))).drop(
        *text_cols
    )
