"""Run one job from the command line.

    python -m tessera.run JOB DATA_DIR [--show N] [--master local[8]]

JOB is ``module.function`` under ``tessera.plans`` (for example
``transactions.tenant_recommendations``) or a bare function name found in one
of the plan modules.  The result is computed in full; ``--show`` prints its
first rows.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil
import time

from . import plans
from .session import build_session


def find_job(name: str):
    if "." in name:
        mod, fn = name.rsplit(".", 1)
        return getattr(importlib.import_module(f"tessera.plans.{mod}"), fn)
    for info in pkgutil.iter_modules(plans.__path__):
        mod = importlib.import_module(f"tessera.plans.{info.name}")
        if callable(getattr(mod, name, None)):
            return getattr(mod, name)
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(description="Run one tessera job")
    ap.add_argument("job")
    ap.add_argument("data_dir")
    ap.add_argument("--show", type=int, default=20)
    ap.add_argument("--master", default=None)
    args = ap.parse_args(argv)
    spark = build_session(args.master)
    job = find_job(args.job)
    t0 = time.perf_counter()
    df = job(spark, args.data_dir)
    df.write.format("noop").mode("overwrite").save()
    print(f"{args.job}: done in {time.perf_counter() - t0:.1f}s")
    if args.show:
        df.show(args.show, truncate=60)
    spark.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
