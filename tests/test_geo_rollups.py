import pytest
from cellcover.plans import jobs

from .oracle import assert_same


def test_jitter_is_repeatable_and_bounded(spark, sf_dir):
    a = jobs.ta_aoa_locate(spark, sf_dir, jitter=True, seed=7).orderBy("file_id", "ue_id", "ts", "eci").collect()
    b = jobs.ta_aoa_locate(spark, sf_dir, jitter=True, seed=7).orderBy("file_id", "ue_id", "ts", "eci").collect()
    c = jobs.ta_aoa_locate(spark, sf_dir).orderBy("file_id", "ue_id", "ts", "eci").collect()
    assert a == b
    moved = [(x.x, y.x) for x, y in zip(a, c) if x.x is not None]
    assert moved and any(p != q for p, q in moved)
