"""Small samples that operators use for load balancing. Sampling never affects results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from wicketflow.runtime import counted_and_cached, parallelism

MAX_SAMPLE_ROWS = 32_768

_INITIAL_SAMPLE_FRACTION = 0.01


@contextmanager
def task_sample(rows: DataFrame, per_task: int) -> Iterator[DataFrame]:
    """Yield a sample of up to roughly ``per_task`` rows per shuffle task, scanning ``rows`` once.

    A fixed fraction is sampled first, then counted and downsampled, which avoids counting ``rows``.
    """
    target_size = min(parallelism(rows.sparkSession) * per_task, MAX_SAMPLE_ROWS // 2)
    # PySpark ignores the seed keyword argument unless fraction is also passed by keyword.
    sample_df = rows.sample(fraction=_INITIAL_SAMPLE_FRACTION, seed=0)
    with counted_and_cached(sample_df) as sample_size:
        yield sample_df.sample(
            fraction=min(target_size / max(sample_size, 1), 1.0), seed=1
        )
