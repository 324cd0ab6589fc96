"""Command line: ``python -m perkspark <job> <data_dir> [output_root]``.

Jobs: silver, gold, quality, export, nightly. The quality job exits with status 1
when a blocking rule fails; the nightly job when any step fails.
"""

from __future__ import annotations

import datetime as dt
import sys

from perkspark.plans import jobs as J
from perkspark.session import build_session


def main(argv: list[str]) -> int:
    if len(argv) < 2:
        print(__doc__)
        return 2
    job, data_dir = argv[0], argv[1]
    out = argv[2] if len(argv) > 2 else None
    spark = build_session()
    now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    if job == "silver":
        J.build_silver_employees_job(spark, data_dir, out, run_at=now).write.format("noop").mode("overwrite").save()
    elif job == "gold":
        J.compute_benefits_gold_job(spark, data_dir, out, run_at=now).write.format("noop").mode("overwrite").save()
    elif job == "quality":
        _, ok = J.run_quality_suite_job(spark, data_dir, out, run_at=now)
        return 0 if ok else 1
    elif job == "export":
        J.export_bi_datasets_job(spark, data_dir, out, run_at=now).show()
    elif job == "nightly":
        steps = J.nightly_benefits_refresh_job(spark, data_dir, out, run_at=now)
        steps.show()
        return 1 if steps.where("statut = 'FAILED'").count() else 0
    else:
        print(__doc__)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
