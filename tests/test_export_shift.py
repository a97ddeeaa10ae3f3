"""Export files with changed units stand out from the stored figures."""

from __future__ import annotations

import math
import random

from starmart.plans.ingest import FIGURES, export_distribution_shift

SALES = "Rank long, " + ", ".join(f"{c} double" for c in FIGURES)


def test_statistic_equals_comparing_all_values(spark):
    rng = random.Random(5)
    def figures(scale, few):
        return [rng.choice([None, rng.randrange(few) / 100 * scale]) for _ in FIGURES[:-1]] + [None]
    stored = [(i, *figures(1, 40)) for i in range(300)]
    files = {"same.csv": [figures(1, 40) for _ in range(200)], "units.csv": [figures(1000, 40) for _ in range(150)],
             "tiny.csv": [[0.1, None, 0.39, 9.0, None]]}
    # Copies of a stored row count once, repeated lines of a file each time.
    bronze = spark.createDataFrame(stored + stored[:50], SALES)
    lines = spark.createDataFrame([(f, i, *row) for f, rows in files.items() for i, row in enumerate(rows)],
                                  "file_name string, " + SALES)
    got = {(r.file_name, r.measure): r for r in export_distribution_shift(bronze, lines).collect()}
    assert len(got) == 15
    for (name, measure), row in got.items():
        at = FIGURES.index(measure)
        a = [r[at] for r in files[name] if r[at] is not None]
        b = [r[at + 1] for r in stored if r[at + 1] is not None]
        assert (row.file_count, row.stored_count) == (len(a), len(b))
        if not a or not b:
            assert row.statistic is None and row.shifted is None
            continue
        share = lambda values, x: sum(v <= x for v in values) / len(values)
        gap = max(abs(share(a, x) - share(b, x)) for x in a + b)
        assert math.isclose(row.statistic, gap, abs_tol=1e-12)
        assert row.shifted == (gap > math.sqrt(math.log(200) * (len(a) + len(b)) / (2 * len(a) * len(b))))
    assert all(got["units.csv", m].shifted and not got["same.csv", m].shifted for m in FIGURES[:-1])
