"""Run one job from the command line and write its result as Parquet.

    python -m ledgerline JOB --tables DIR --output DIR [--set NAME=VALUE ...] [--checkpoint-dir DIR] [--show N]

``--tables`` is the folder of landed tables; the result goes to ``--output``, a folder that must not
exist yet. ``--set`` passes a parameter of the job, such as its period, tag, market or target table:
times and dates in ISO form (UTC), lists separated by commas, lengths of time in hours. Session settings come from ``spark-submit`` or the environment as usual; the jobs' own
recommended settings are applied on top when the session is created here.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import demand, flows, markets, models, rates, wallets
from ledgerline.session import recommended_conf

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job that takes a session and a folder of tables, by name."""
    found: dict[str, Job] = {}
    for module in (rates, flows, wallets, markets, demand, models):
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return found


#: How the text of a parameter is read, by the type that the job declares.
READERS = {
    "str": str,
    "int": int,
    "float": float,
    "bool": {"true": True, "false": False}.__getitem__,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
    "timedelta": lambda hours: timedelta(hours=float(hours)),
    "Sequence[str]": lambda names: names.split(","),
}


def job_parameters(job: Job, given: Sequence[str]) -> dict[str, object]:
    """The job's keyword arguments from texts ``NAME=VALUE``; raises ValueError for what it cannot take.

    ``start`` and ``end`` are times where the job declares no type.
    """
    known = dict(list(inspect.signature(job).parameters.items())[2:])
    found = {}
    for text in given:
        name, _, value = text.partition("=")
        if name not in known:
            raise ValueError(f"no parameter {name!r}; there are: {', '.join(known) or 'none'}")
        declared = known[name].annotation
        kind = declared.removesuffix(" | None") if isinstance(declared, str) else "datetime"
        if kind not in READERS or declared is inspect.Parameter.empty and name not in ("start", "end"):
            raise ValueError(f"{name} can only be set from Python")
        try:
            found[name] = READERS[kind](value)
        except (KeyError, ValueError):
            raise ValueError(f"{value!r} is no {kind} for {name}") from None
    missing = [n for n, p in known.items() if p.default is inspect.Parameter.empty and n not in found]
    if missing:
        raise ValueError(f"missing: {', '.join(missing)}")
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs()), metavar="JOB", help="one of: " + ", ".join(sorted(jobs())))
    parser.add_argument("--tables", required=True, help="folder holding {name}.parquet tables")
    parser.add_argument("--output", required=True, help="where the result is written as Parquet")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and staged tables")
    parser.add_argument("--show", type=int, default=0, help="also print this many result rows")
    args = parser.parse_args(argv)
    job = jobs()[args.job]
    try:
        parameters = job_parameters(job, args.set)
    except ValueError as wrong:
        parser.error(str(wrong))

    builder = SparkSession.builder.appName(f"ledgerline-{args.job}")
    for key, value in recommended_conf().items():
        builder = builder.config(key, value)
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    spark = builder.getOrCreate()
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    job(spark, args.tables, **parameters).write.parquet(args.output)
    if args.show:
        spark.read.parquet(args.output).show(args.show, truncate=False)
    return 0
