import decimal
import random

from pyspark.sql import functions as F

from salesmart.operators.ranking import flag_top


def _brute(rows, keep):
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    return {r[0] for r in order[:keep]}


def test_flag_top_matches_a_full_sort_with_heavy_ties(spark):
    rnd = random.Random(5)
    # A third of the rows share one value (a hot key); others are spread with repeats.
    rows = [(i, decimal.Decimal(0)) for i in range(0, 3000, 3)]
    rows += [(i, decimal.Decimal(rnd.randint(0, 40)) / 4) for i in range(1, 3000, 3)]
    rows += [(i, decimal.Decimal(rnd.randint(0, 4000)) / 100) for i in range(2, 3000, 3)]
    df = spark.createDataFrame(rows, "id long, v decimal(28,4)").repartition(7).persist()
    for keep, per_part in [(0, 100), (1, 100), (599, 100), (600, 50), (2000, 100), (2100, 10**6), (3000, 100)]:
        flagged = flag_top(df, "v", "id", keep, rows_per_partition=per_part)
        got = {r[0] for r in flagged.where(F.col("is_top")).select("id").collect()}
        assert got == _brute(rows, keep), keep
        assert flagged.count() == len(rows)
    df.unpersist()
