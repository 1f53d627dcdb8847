"""Prediction, forecasting and clustering jobs trained on the stored history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tarebook.models import gaps
from tarebook.models.forecast import forecast_tonnage
from tarebook.models.segments import NUM_SEGMENTS, segment_by_waste_mix
from tarebook.sources.tables import Tables

# The stored history covers 2022 to 2024. The last six months are held out for model evaluation.
FIRST_YEAR, LAST_YEAR = 2022, 2024
TRAIN_BEFORE = date(2024, 7, 1)


def learn_product_group(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict the product group for each held-out, undated or unlabelled weighing."""
    return gaps.suggest_product_groups(Tables(spark, data_dir).history, train_before)


def learn_hazard_flag(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict the probability of hazardous waste for weighings that are held out, undated or lack a waste code."""
    return gaps.estimate_hazard(Tables(spark, data_dir).history, train_before)


def learn_recovery_rates(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict material and energy recovery rates for weighings that are held out, undated or lack rates."""
    return gaps.estimate_recovery_rates(Tables(spark, data_dir).history, train_before)


def forecast_monthly_tonnage(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Forecast each tenant's monthly tonnage for the year after ``last_year``, with a backtest on ``last_year``."""
    return forecast_tonnage(
        Tables(spark, data_dir).history, first_year, [last_year, last_year + 1]
    )


def segment_sites(
    spark: SparkSession, data_dir: str, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster customer sites into segments with a similar waste mix."""
    return segment_by_waste_mix(Tables(spark, data_dir).history, num_segments)
