"""Command line for the batch jobs: ``python -m larkspur <job> [options]``.

Every job reads and writes the locations it is given, so the same command
runs under ``spark-submit`` on a cluster (pass ``--master`` only for local
runs). Each job prints its report as one JSON line.
"""

from __future__ import annotations

import argparse
import json
import logging

from larkspur.plans import bank, flights, fx, products, retail, reviews, sensors, taxi, wiki
from larkspur.session import build_session


def _dates(text: str | None):
    """'2017-01-01:2017-12-31' is a range, 'a,b,c' a list, nothing means every date."""
    if not text:
        return None
    if ":" in text:
        first, last = text.split(":", 1)
        return (first, last)
    return text.split(",")


JOBS = {
    "wiki-filter": (lambda s, a: wiki.filter_edits_job(s, a.source, a.target, a.country),
                    "non-robot edits of one country, as Parquet"),
    "wiki-channel-counts": (lambda s, a: wiki.channel_counts_job(s, a.source, a.target),
                            "edits per channel, as Parquet"),
    "taxi-shared-trips": (lambda s, a: taxi.shared_trips_job(s, a.source, a.target),
                          "trips with more than two passengers and a total above one dollar"),
    "fx-load": (lambda s, a: fx.load_rates(s, a.source, a.target, a.errors, _dates(a.dates)),
                "rebase daily responses to SGD; unusable days to the error table"),
    "bank-land": (lambda s, a: bank.land_csv(s, a.source, a.target),
                  "headered statement CSV to text Parquet"),
    "bank-convert": (lambda s, a: bank.conversion_job(s, a.source, a.rates, a.target, a.mode),
                     "statement lines converted to SGD with the rate table"),
    "customers-cleanse": (lambda s, a: retail.cleanse_job(s, a.source, a.target),
                          "repaired customer table, as a new snapshot"),
    "flights-layout": (lambda s, a: flights.write_year_layout(s.read.parquet(a.source), a.target),
                       "flights as headered CSV in Year= directories"),
    "late-readings": (lambda s, a: sensors.late_readings_job(s, a.source, a.target),
                      "readings a 5-second watermark drops"),
    "category-tables": (lambda s, a: reviews.category_tables_job(s, a.source, a.database),
                        "category dictionary and business bridge tables"),
    "product-tables": (lambda s, a: products.shred_job(s, a.source, a.database),
                       "product detail and rating tables"),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="larkspur", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS), help="; ".join(f"{k}: {v[1]}" for k, v in sorted(JOBS.items())))
    parser.add_argument("--source", required=True, help="input location")
    parser.add_argument("--target", help="output location")
    parser.add_argument("--errors", help="error table location (fx-load)")
    parser.add_argument("--rates", help="rate table location (bank-convert)")
    parser.add_argument("--dates", help="run dates: first:last or a,b,c (fx-load)")
    parser.add_argument("--mode", default="divide", choices=["divide", "multiply"], help="conversion formula")
    parser.add_argument("--country", default=wiki.DEFAULT_COUNTRY)
    parser.add_argument("--database", help="catalog database for saved tables")
    parser.add_argument("--master", help="Spark master for local runs, e.g. local[8]")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session(f"larkspur-{args.job}", master=args.master)
    report = JOBS[args.job][0](spark, args)
    print(json.dumps(report if isinstance(report, dict) else {"result": report}, default=str))


if __name__ == "__main__":
    main()
