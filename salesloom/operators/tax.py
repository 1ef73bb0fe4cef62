"""Provincial tax rates summarised per province and per country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.functions import round_half_up


def province_max_tax(tax_rate: DataFrame) -> DataFrame:
    """Highest rate per province that has any, with the number of its rate rows.

    Taking the maximum first means a province with several tax types is never
    counted twice in a country's mean.
    """
    return tax_rate.groupBy("province_id").agg(
        F.max("tax_rate").alias("tax_rate"), F.count(F.lit(1)).alias("rate_count")
    )


def country_tax_profile(province: DataFrame, tax_rate: DataFrame) -> DataFrame:
    """Per country: provinces, taxed provinces, mean top rate and share taxed.

    ``mean_tax_rate`` is the unweighted mean of the provinces' top rates over
    taxed provinces, rounded half away from zero to 1 place, null when there
    are none.  ``perc_provinces_w_tax`` is a fraction (10 of 53 gives 0.19).
    Rates of provinces missing from ``province`` are ignored.
    """
    top = province_max_tax(tax_rate).select("province_id", "tax_rate")
    per_province = province.select("province_id", "country_code").join(top, "province_id", "left")
    return per_province.groupBy("country_code").agg(
        F.count("province_id").alias("provinces"),
        F.count("tax_rate").alias("provinces_w_tax"),
        round_half_up(F.avg("tax_rate"), 1).cast("double").alias("mean_tax_rate"),
        round_half_up(
            F.count("tax_rate").cast("decimal(20,0)") / F.count("province_id"), 2
        ).cast("double").alias("perc_provinces_w_tax"),
    )
