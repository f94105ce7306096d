"""Run one job over a folder of stored tables and write (or show) its result.

    python -m marquee list
    python -m marquee run metadata_merge /data/catalog --out /data/reports/merge --format parquet
    python -m marquee run views_by_title_country /data/catalog --show 20

On a cluster, submit the same module with ``spark-submit``; set ``spark.checkpoint.dir`` to a
folder every executor can reach, since snapshots, ledgers and stream state are written there.
"""

from __future__ import annotations

import argparse

from marquee.jobs import all_jobs, job
from marquee.session import build_session


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="marquee")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    r = sub.add_parser("run", help="run a job")
    r.add_argument("job")
    r.add_argument("base", help="folder holding the stored tables (<name>.parquet)")
    r.add_argument("--out", help="write the result here instead of showing it")
    r.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    r.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    r.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    a = p.parse_args(argv)
    if a.cmd == "list":
        for name, fn in all_jobs().items():
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    spark = build_session(app=f"marquee-{a.job}", master=a.master)
    df = job(a.job)(spark, a.base)
    if a.out:
        w = df.write.mode("errorifexists")
        (w.option("header", True).csv(a.out) if a.format == "csv" else w.format(a.format).save(a.out))
    else:
        df.show(a.show, truncate=80)


if __name__ == "__main__":
    main()
