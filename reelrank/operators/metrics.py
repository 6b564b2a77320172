"""Error metrics and model selection over scored rating rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rating_error(scored: DataFrame, rating: str = "rating",
                 prediction: str = "prediction", by: tuple[str, ...] = ()) -> DataFrame:
    """(n_scored, n_unscored, mse, rmse) over rows with a rating and a prediction, for each
    group of ``by``.

    A NULL or NaN prediction marks an unscored row: it is counted, never treated
    as an error of zero. mse and rmse are NULL when nothing is scored."""
    pred = F.col(prediction).cast("double")
    ok = pred.isNotNull() & ~F.isnan(pred)
    err = F.when(ok, F.pow(F.col(rating) - pred, 2))
    out = scored.groupBy(*by).agg(
        F.count(F.when(ok, 1)).alias("n_scored"),
        F.count(F.when(~ok | pred.isNull(), 1)).alias("n_unscored"),
        F.avg(err).alias("mse"),
    )
    return out.select(*by, "n_scored", "n_unscored", "mse", F.sqrt("mse").alias("rmse"))


def baseline_mean_error(train: DataFrame, test: DataFrame) -> DataFrame:
    """(n_test, mean_rating, rmse) of predicting the training mean for every test row.

    The mean is one scalar, so it is computed first and applied as a literal."""
    mean = train.agg(F.avg("rating").alias("m")).first()["m"]
    m = F.lit(mean).cast("double")
    out = test.agg(F.count(F.lit(1)).alias("n_test"), F.avg(F.pow(F.col("rating") - m, 2)).alias("mse"))
    return out.select(
        "n_test",
        F.when(F.col("n_test") > 0, m).alias("mean_rating"),
        F.sqrt("mse").alias("rmse"),
    )


def running_best(trials: DataFrame, order: str, rmse: str = "rmse") -> DataFrame:
    """Adds best_rmse (least non-NULL rmse so far) and improved (strictly below
    every earlier non-NULL rmse) in ``order``; trial tables are small."""
    valid = F.when(~F.isnan(F.col(rmse)), F.col(rmse))
    so_far = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    prev_best = F.min(valid).over(before)
    return trials.withColumn("best_rmse", F.min(valid).over(so_far)).withColumn(
        "improved", valid.isNotNull() & (prev_best.isNull() | (valid < prev_best)))


def best_trial(trials: DataFrame, order: str, rmse: str = "rmse") -> DataFrame:
    """The trial with the least non-NULL, non-NaN rmse; the earliest wins a tie."""
    valid = trials.where(F.col(rmse).isNotNull() & ~F.isnan(F.col(rmse)))
    return valid.orderBy(F.asc(rmse), F.asc(order)).limit(1)
