"""Stage 0: convert raw data to numeric base features with no missing values, fitting on the training data only."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from tabwright.functions.derive import recode
from tabwright.functions.sql import quote
from tabwright.operators.base import Learned
from tabwright.operators.binning import EqualWidthBinner, EqualWidthBinnerModel
from tabwright.operators.imputation import (
    DonorImputer,
    DonorImputerModel,
    ImputerModel,
    ModeImputer,
    fill_sequentially,
)
from tabwright.operators.lookup import Lookup
from tabwright.operators.ordering import descending
from tabwright.operators.reshape import aggregate, nan_to_null, select, with_columns
from tabwright.plans.datasets import PASSENGERS, RawTableSpec, TrainTest
from tabwright.session import run_concurrently
from tabwright.sources.workspace import checkpoint


def apply_roles_and_codes(
    raw: TrainTest, table_spec: RawTableSpec = PASSENGERS, keep_unlisted: bool = False
) -> TrainTest:
    """Validate column roles, drop discarded columns, recode string categories and replace NaN with null."""
    train_df = table_spec.roles.apply(raw.train)
    test_df = table_spec.roles.apply(raw.test, labelled=False)
    return TrainTest(
        _recode_columns(train_df, table_spec, keep_unlisted),
        _recode_columns(test_df, table_spec, keep_unlisted),
    )


def _recode_columns(
    df: DataFrame, table_spec: RawTableSpec, keep_unlisted: bool = False
) -> DataFrame:
    recode_exprs = {
        column: recode(column, codes, keep_unlisted)
        for column, codes in table_spec.codes.items()
    }
    return with_columns(nan_to_null(df), recode_exprs)


@dataclass(eq=False)
class CleaningModel(Learned):
    """Transforms raw unlabelled rows into their id and base ``features``. Raises if any of these columns is missing.

    Nulls in the binned column are imputed from the last similar training row, and other nulls with the training mode.
    """

    table: RawTableSpec
    features: Sequence[str]
    bins: EqualWidthBinnerModel
    donors: DonorImputerModel
    modes: ImputerModel

    def _transform(self, dataset: DataFrame) -> DataFrame:
        required_columns = [self.table.roles.row_id, *self.features]
        if missing_columns := [
            name for name in required_columns if name not in dataset.columns
        ]:
            raise ValueError(
                f"the rows lack columns that the model needs: {missing_columns}"
            )
        binned_df = self.bins.transform(
            _recode_columns(select(dataset, *required_columns), self.table)
        )
        return self.modes.transform(
            self.donors.transform(binned_df).drop("donor_id", "origin")
        )


def fit_cleaning(
    train_df: DataFrame,
    table_spec: RawTableSpec = PASSENGERS,
    materialize: Callable[[DataFrame], DataFrame] = checkpoint,
) -> tuple[DataFrame, CleaningModel]:
    """Return the cleaned training data, as stored by ``materialize``, and the fitted cleaning model.

    During training, nulls in the binned column are forward-filled from the preceding row, ordered by ``similar_by``.
    """
    row_id = table_spec.roles.row_id
    encoded_df = _recode_columns(table_spec.roles.apply(train_df), table_spec)
    features = table_spec.roles.features(encoded_df)
    if non_numeric := [
        name
        for name in features
        if not isinstance(encoded_df.schema[name].dataType, NumericType)
    ]:
        raise ValueError(f"features that are not numeric need codes: {non_numeric}")

    def bin_and_fill() -> tuple[EqualWidthBinnerModel, DataFrame]:
        binner = EqualWidthBinner([table_spec.binned]).fit(encoded_df)
        order_by = descending(encoded_df, table_spec.similar_by)
        return binner, fill_sequentially(
            binner.transform(encoded_df), table_spec.binned, row_id, order_by
        ).drop("donor_id")

    # Select donors before nulls in their key are imputed, then read their bins from the materialized data.
    last_ids_df = aggregate(
        encoded_df,
        [table_spec.similar_by],
        {"_id": f"max({quote(row_id)})", "_last": "true"},
    )
    last_id_lookup = Lookup(last_ids_df, ["_id"])
    (binner, filled_df), mode_imputer, _ = run_concurrently(
        train_df.sparkSession,
        bin_and_fill,
        lambda: ModeImputer(
            [name for name in features if name != table_spec.binned]
        ).fit(encoded_df),
        last_id_lookup.measure,
    )
    cleaned_df = materialize(mode_imputer.transform(filled_df))
    donors_df = last_id_lookup.attach(
        select(cleaned_df, row_id, table_spec.binned), [quote(row_id)]
    ).filter("_last")
    donor_imputer = DonorImputer(table_spec.binned, table_spec.similar_by, row_id).fit(
        donors_df
    )
    return cleaned_df, CleaningModel(
        table_spec, features, binner, donor_imputer, mode_imputer
    )


def clean(
    raw: TrainTest,
    write: Callable[[DataFrame, str], DataFrame],
    table_spec: RawTableSpec = PASSENGERS,
) -> TrainTest:
    """Clean, write and return both tables. ``write`` receives each DataFrame and its name, ``train`` or ``test``."""
    table_spec.roles.check(raw.test, labelled=False)
    train_df, model = fit_cleaning(raw.train, table_spec, lambda df: write(df, "train"))
    test_df = model.transform(raw.test)
    TrainTest(train_df, test_df).check(table_spec.roles.label)
    return TrainTest(train_df, write(test_df, "test"))


def clean_categories(
    train_df: DataFrame, table_spec: RawTableSpec = PASSENGERS
) -> DataFrame:
    """Return the training label and categorical columns as ``clean`` would, skipping its forward fill."""
    roles = table_spec.roles
    encoded_df = select(
        _recode_columns(roles.apply(train_df), table_spec),
        roles.label,
        *roles.categorical,
    )
    return ModeImputer(roles.categorical).fit(encoded_df).transform(encoded_df)
