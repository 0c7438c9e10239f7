"""Fundraising analytics on Spark."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from almoner import DEFAULT_AS_OF_YEAR
from almoner.catalog import QUERIES
from almoner.jobs.appeals.send_list import build_send_decisions, write_send_list
from almoner.jobs.branches.reports import write_branch_reports
from almoner.jobs.cleanup.ledger import classify_opportunities, write_clean_ledger
from almoner.jobs.incremental.contacts import ContactStore
from almoner.jobs.incremental.profiles import ProfileStore
from almoner.jobs.ingest.conversion import convert_extracts
from almoner.jobs.ingest.warehouse import Warehouse
from almoner.jobs.privacy.pseudonyms import write_pseudonymised_extracts
from almoner.jobs.report.analyses import OUTPUTS
from almoner.jobs.report.folders import OutputFolder
from almoner.jobs.report.outcomes import analysis_outcomes
from almoner.jobs.report.run import ReportError, run_report
from almoner.plans.donors.history import backfill_history
from almoner.plans.donors.personas import donor_personas
from almoner.plans.gifts.ledger import read_ledger
from almoner.session import build_session
from almoner.sources.csv_records import CsvFormatError
from almoner.sources.csv_tables import write_csv_table
from almoner.sources.entities import ENTITIES
from almoner.sources.locations import Location
from almoner.sources.scratch import scratch_scope
from almoner.sources.stored_table import StoredTable
from almoner.sources.tables import read_table, read_tables
from almoner.streaming.campaigns import (
    CampaignDailyActivity,
    EnrichedEvents,
    TrailingOpens,
)
from almoner.streaming.contacts import ContactSessions, SuppressionList
from almoner.streaming.gifts import ChurchGiving, DonorPersonas, GiftsAfterOpens
from almoner.streaming.job import read_landing_stream

# Maps each streaming job name to (job class, streaming tables, static tables).
_STREAM_JOBS = {
    "enriched-events": (EnrichedEvents, ["email_events"], ["campaigns", "contacts"]),
    "campaign-daily-activity": (CampaignDailyActivity, ["email_events"], []),
    "trailing-opens": (TrailingOpens, ["email_events"], ["contacts"]),
    "contact-sessions": (ContactSessions, ["email_events"], []),
    "suppression-list": (SuppressionList, ["email_events"], []),
    "donor-personas": (DonorPersonas, ["opportunities"], []),
    "church-giving": (ChurchGiving, ["opportunities"], ["accounts"]),
    "gifts-after-opens": (GiftsAfterOpens, ["opportunities", "email_events"], []),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28} {inspect.getdoc(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("almoner").setLevel(logging.INFO)
    spark = build_session()
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except (ReportError, CsvFormatError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate a folder of CSV extracts and write the persona, campaign and church tables."""
    analyses = args.only or tuple(OUTPUTS)
    run_report(
        spark,
        args.extracts,
        args.output,
        args.as_of_year,
        analyses,
        args.personas,
        args.resume,
    )


def _show_status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the status of the latest report run in an output folder."""
    outputs = OutputFolder(Location(spark, args.output))
    analysis_outcomes(outputs).show(truncate=False)
    print(outputs.error_summary() or "No error stopped the run.")


def _run_convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert a folder of CSV extracts to Parquet tables."""
    written_tables = convert_extracts(
        Location(spark, args.extracts), Location(spark, args.tables)
    )
    print("Wrote", ", ".join(written_tables))


def _run_branch_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write metrics and donors for each branch office from its raw extract lines."""
    lines = read_table(spark, args.tables, "extract_lines")
    write_branch_reports(lines, Location(spark, args.store), args.as_of_year)


def _run_send_list(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the send list and excluded contacts for the next appeal."""
    contacts, events = read_tables(spark, args.tables, "contacts", "email_events")
    personas = donor_personas(read_ledger(spark, args.tables), args.as_of_year)
    write_send_list(
        build_send_decisions(contacts, events, personas), Location(spark, args.store)
    )


def _run_clean_ledger(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the clean gift ledger and the excluded rows with their exclusion reasons."""
    classified = classify_opportunities(
        *read_tables(spark, args.tables, "opportunities", "accounts")
    )
    write_clean_ledger(classified, Location(spark, args.store))


def _run_pseudonymise(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the six extracts for external analysts, without names, email addresses, notes or real ids."""
    tables = {
        entity: read_table(spark, args.tables, entity.name) for entity in ENTITIES
    }
    write_pseudonymised_extracts(
        tables, Location(spark, args.store), args.secret_file.read_bytes()
    )


def _list_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the superseded folders of a stored table, which can be deleted."""
    for folder in StoredTable(Location(spark, args.table)).superseded():
        print(folder.path)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query against a folder of Parquet tables."""
    query = QUERIES[args.name]
    _show_or_write(query(spark, args.tables, **_as_of_year_kwargs(query, args)), args)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load raw extract lines into canonical tables."""
    Warehouse(Location(spark, args.store)).load(
        read_table(spark, args.tables, "extract_lines")
    )


def _merge_gifts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge one batch of opportunities into the stored donor profiles."""
    store = ProfileStore(Location(spark, args.store), args.as_of_year)
    store.merge(args.batch_id, read_table(spark, args.tables, "opportunities"))
    _show_or_write(store.profiles(), args)


def _update_contacts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply updates to the stored contact table, initialising it from the full export if it is new."""
    store = ContactStore(Location(spark, args.store))
    store.start_from(read_table(spark, args.tables, "contacts"))
    store.apply_in_batches(read_table(spark, args.tables, "contact_updates"))
    _show_or_write(store.contacts(), args)


def _backfill_personas(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the persona history, overwriting the given years if they exist."""
    backfill_history(
        read_ledger(spark, args.tables), args.years, Location(spark, args.store)
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over files as they land in the table folders."""
    job_class, stream_names, static_names = _STREAM_JOBS[args.job]
    static_tables = read_tables(spark, args.tables, *static_names)
    job = job_class(
        Location(spark, args.store),
        *static_tables,
        **_as_of_year_kwargs(job_class, args),
    )
    streams = (
        read_landing_stream(
            spark, name, f"{args.tables}/{name}.parquet", args.files_per_batch
        )
        for name in stream_names
    )
    job.start(*streams, every=args.every, partitions=args.partitions).awaitTermination()
    _show_or_write(job.result(), args)


def _as_of_year_kwargs(function: Callable, args: argparse.Namespace) -> dict[str, int]:
    return (
        {"as_of_year": args.as_of_year}
        if "as_of_year" in inspect.signature(function).parameters
        else {}
    )


def _show_or_write(result: DataFrame, args: argparse.Namespace) -> None:
    """Show the first rows, or write the full result to an output folder, which must not already exist."""
    if args.output is None:
        result.show(truncate=False)
    elif (output := Location(result.sparkSession, args.output)).exists():
        raise FileExistsError(f"{args.output} exists already")
    elif args.format == "csv":
        write_csv_table(result, output)
    else:
        result.write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    def make_parent_parser() -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False)

    year_opts, table_opts, store_opts, output_opts = (
        make_parent_parser() for _ in range(4)
    )
    year_opts.add_argument(
        "--as-of-year",
        type=int,
        default=DEFAULT_AS_OF_YEAR,
        help="default: %(default)s",
    )
    table_opts.add_argument(
        "--tables", required=True, help="folder with one <name>.parquet per table"
    )
    store_opts.add_argument(
        "--store", required=True, help="folder in which the job keeps its tables"
    )
    output_opts.add_argument(
        "--output",
        help="new folder for the result; without it the first rows are shown",
    )
    output_opts.add_argument("--format", choices=("parquet", "csv"), default="parquet")

    parser = argparse.ArgumentParser(prog="almoner", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named results.")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    report = add_command("report", _run_report, year_opts)
    report.add_argument("extracts", help="folder with the six CSV extracts")
    report.add_argument("output", help="folder for the report's tables, log and status")
    report.add_argument(
        "--only", nargs="+", choices=tuple(OUTPUTS), help="run only these analyses"
    )
    report.add_argument(
        "--personas",
        help="stored personas, for a campaign analysis without the persona analysis",
    )
    report.add_argument(
        "--resume",
        action="store_true",
        help="keep analyses that are finished for these extracts",
    )

    add_command("status", _show_status).add_argument(
        "output", help="folder that a report was written to"
    )
    add_command("convert", _run_convert, table_opts).add_argument(
        "extracts", help="folder with CSV extracts"
    )
    add_command("query", _run_query, table_opts, year_opts, output_opts).add_argument(
        "name", choices=tuple(QUERIES), metavar="name"
    )
    add_command("ingest", _run_ingest, table_opts, store_opts)
    add_command(
        "branch-reports", _run_branch_reports, table_opts, store_opts, year_opts
    )
    add_command("send-list", _run_send_list, table_opts, store_opts, year_opts)
    add_command("clean-ledger", _run_clean_ledger, table_opts, store_opts)
    pseudonymise = add_command(
        "pseudonymise", _run_pseudonymise, table_opts, store_opts
    )
    pseudonymise.add_argument(
        "--secret-file",
        type=Path,
        required=True,
        help="the same secret gives the same ids",
    )
    add_command("superseded", _list_superseded).add_argument(
        "table", help="folder of a stored table, such as JOB/table"
    )
    merge = add_command(
        "merge-gifts", _merge_gifts, table_opts, store_opts, year_opts, output_opts
    )
    merge.add_argument(
        "--batch-id", required=True, help="a batch with the same id is merged only once"
    )
    add_command(
        "update-contacts", _update_contacts, table_opts, store_opts, output_opts
    )
    add_command(
        "backfill-personas", _backfill_personas, table_opts, store_opts
    ).add_argument("years", type=int, nargs="+")

    stream = add_command(
        "stream", _run_stream, table_opts, store_opts, year_opts, output_opts
    )
    stream.add_argument("job", choices=tuple(_STREAM_JOBS))
    stream.add_argument(
        "--every",
        help="keep running and look for files this often, such as '10 minutes'",
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)
    stream.add_argument(
        "--partitions",
        type=int,
        help="shuffle and state partitions; default: the session's",
    )
    return parser
