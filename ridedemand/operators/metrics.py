"""Prediction error metrics, per group of prediction rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _scored(pred: DataFrame, label: str, prediction: str) -> DataFrame:
    return pred.filter(F.col(label).isNotNull() & F.col(prediction).isNotNull())


def mean_absolute_error(pred: DataFrame, by=(), label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows with both values and their mean absolute error per group (null for no rows)."""
    return _scored(pred, label, prediction).groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col(prediction) - F.col(label))).alias("mae"),
    )


def normalized_error_expr(label: str = "label", prediction: str = "prediction"):
    """mean|label - prediction| / mean sqrt(label^2 + prediction^2): a ratio of means.

    Null when there are no rows or the denominator is zero.
    """
    l, p = F.col(label), F.col(prediction)
    return F.try_divide(F.avg(F.abs(l - p)), F.avg(F.sqrt(l * l + p * p)))


def normalized_error(pred: DataFrame, by, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per group: rows with both values and the normalized error (0 to sqrt(2), or null)."""
    return _scored(pred, label, prediction).groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), normalized_error_expr(label, prediction).alias("normalized_error")
    )


def overall_normalized_error(errors: DataFrame, by=(), col: str = "normalized_error") -> DataFrame:
    """Unweighted mean of per-file errors per group; null errors are skipped."""
    return errors.groupBy(*by).agg(
        F.count(col).alias("files"), F.avg(col).alias("overall")
    )
