"""Command line: ``python -m runledger list`` or ``python -m runledger run NAME ROOT [--out PATH]``."""

from __future__ import annotations

import argparse

from runledger.plans import catalog
from runledger.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="runledger")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("name")
    run.add_argument("root")
    run.add_argument("--out")
    run.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    jobs = catalog()
    if args.cmd == "list":
        print("\n".join(sorted(jobs)))
        return
    spark = build_session(args.master)
    df = jobs[args.name](spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(50, truncate=False)


if __name__ == "__main__":
    main()
