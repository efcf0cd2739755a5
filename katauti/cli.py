"""Command-line interface with one subcommand per job, for use with ``spark-submit`` or locally."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from katauti import schemas
from katauti.classify import Classifier, chain_classifiers
from katauti.classify.chat import ChatEndpoint
from katauti.classify.keywords import KeywordRules
from katauti.classify.learned import LearnedModel
from katauti.classify.replies import HostedModel, LoggedReplies
from katauti.errors import AuditError
from katauti.options import COMPANY_YEAR, AuditOptions
from katauti.plans import (
    audit,
    book_audits,
    book_deliveries,
    book_folders,
    book_sections,
    exports,
    extract,
    ingest,
    maintenance,
    results,
    sections,
    steps,
)
from katauti.plans.results import JobResult
from katauti.session import build_session
from katauti.sinks.tables import OutputFolder, SnapshotTable
from katauti.sources.inputs import AuditInputs, read_input
from katauti.sources.jdbc import Database
from katauti.streaming.changes import BackdatedChangeStream, VoucherVersionStream
from katauti.streaming.daybook import (
    BookedTaxStream,
    NewLedgerStream,
    ThresholdAlertStream,
    VendorTotalsStream,
)
from katauti.streaming.returns import ReturnIntakeStream
from katauti.streaming.runtime import StreamJob


@dataclass(frozen=True)
class CommandContext:
    """Builds job inputs, options and classifiers from the parsed command-line arguments."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def folder(self) -> OutputFolder:
        return OutputFolder(self.spark, self.args.output)

    @property
    def inputs(self) -> AuditInputs:
        sources = {
            field.name: getattr(self.args, field.name) for field in fields(AuditInputs)
        }
        if self.args.jdbc_url:
            sources |= dict.fromkeys(
                ("daybook", "ledger_master"), Database(self.args.jdbc_url)
            )
        return AuditInputs(**sources)

    @property
    def step_inputs(self) -> AuditInputs:
        return audit.with_stored_tables(self.inputs, self.folder)

    @property
    def options(self) -> AuditOptions:
        return AuditOptions(
            large_buyer=self.args.large_buyer,
            booked_once=self.args.booked_once,
            filed_once=self.args.filed_once,
            limit_scope=COMPANY_YEAR if self.args.per_company_year else (),
        )

    @property
    def classifier(self) -> Classifier | None:
        args, classifiers = self.args, []
        if args.replies:
            classifiers.append(
                LoggedReplies(
                    read_input(self.spark, schemas.CLASSIFIER_REPLIES, args.replies)
                )
            )
        if args.keywords:
            classifiers.append(
                KeywordRules(
                    read_input(self.spark, schemas.SECTION_KEYWORDS, args.keywords)
                )
            )
        if args.learned:
            classifiers.append(LearnedModel(self.folder.read(sections.SECTION_MODEL)))
        if args.hosted:
            classifiers.append(
                HostedModel(
                    ChatEndpoint(*args.hosted),
                    self.folder.path("classifier_log"),
                    args.rate,
                )
            )
        return chain_classifiers(*classifiers) if classifiers else None


def run_audit(ctx: CommandContext) -> JobResult:
    """Run every step, from the raw inputs to all reports."""
    job = audit.Audit(
        ctx.spark,
        ctx.inputs,
        ctx.args.output,
        ctx.options,
        ctx.classifier,
        ctx.args.extract,
    )
    return job.run(ctx.args.resume)


def run_extract(ctx: CommandContext) -> JobResult:
    """Land the daybook and the ledger master."""
    extract.extract_ledger_master(ctx.spark, ctx.inputs.ledger_master, ctx.args.output)
    return extract.extract_daybook(ctx.spark, ctx.inputs.daybook, ctx.args.output)


def run_sections(ctx: CommandContext) -> JobResult:
    """Map expense ledgers to sections and refresh the cache."""
    inputs = AuditInputs(
        daybook=ctx.step_inputs.daybook, section_cache=ctx.inputs.section_cache
    )
    return sections.map_sections(ctx.spark, inputs, ctx.args.output, ctx.classifier)


def run_train(ctx: CommandContext) -> JobResult:
    """Train the section model on the cache, and measure it on held-out names."""
    sections.train_section_model(
        ctx.spark, ctx.step_inputs.section_cache, ctx.args.output
    )
    return sections.validate_section_model(
        ctx.spark, ctx.step_inputs.section_cache, ctx.args.output
    )


def run_withholding(ctx: CommandContext) -> JobResult:
    """Calculate the tax due on every expense line."""
    return steps.run_withholding(
        ctx.spark, ctx.step_inputs, ctx.args.output, ctx.options
    )


def run_books(ctx: CommandContext) -> JobResult:
    """Compare the tax due with the tax booked."""
    return steps.run_books_reconciliation(
        ctx.spark, ctx.step_inputs, ctx.args.output, ctx.options
    )


def run_returns(ctx: CommandContext) -> JobResult:
    """Parse the quarterly returns."""
    return steps.run_return_parsing(ctx.spark, ctx.inputs, ctx.args.output)


def run_filing(ctx: CommandContext) -> JobResult:
    """Compare the tax due and the tax booked with the tax filed."""
    return steps.run_filing_reconciliation(ctx.spark, ctx.args.output, ctx.options)


def run_export(ctx: CommandContext) -> JobResult:
    """Publish the stored reports as workbooks, and one taxpayer's also as ordered CSV files."""
    folder, output = ctx.folder, ctx.args.output
    books_report, filing_report = folder.read(results.BOOKS_REPORT), folder.read(
        results.FILING_REPORT
    )
    if folder.has(book_folders.BOOK_STATUS):
        books = folder.read(book_folders.BOOK_STATUS).where("ready")
    else:
        exports.export_expense_report(folder.read(results.EXPENSES), output)
        exports.export_filing_report(filing_report, output)
        exports.export_lists(folder)
        if (cache := SnapshotTable(folder, results.SECTION_CACHE).read()) is not None:
            exports.export_section_cache(cache, output)
        books, books_report, filing_report = (
            df.withColumn("book", lit("audit"))
            for df in (ctx.spark.range(1), books_report, filing_report)
        )
    exports.export_workbooks(exports.BOOKS_WORKBOOK, books, books_report, output)
    return exports.export_workbooks(
        exports.FILING_WORKBOOK, books, filing_report, output
    )


def run_book_folders(ctx: CommandContext) -> JobResult:
    """Audit many taxpayers from a directory with one folder of files for each."""
    return book_folders.audit_book_folders(
        ctx.spark, ctx.args.source, ctx.args.output, ctx.options
    )


def run_book_sections(ctx: CommandContext) -> JobResult:
    """List and classify each taxpayer's uncached ledgers, and refresh its cache."""
    return book_sections.classify_book_ledgers(
        ctx.spark, ctx.args.source, ctx.args.output, ctx.classifier
    )


def run_book_audits(ctx: CommandContext) -> JobResult:
    """Classify and audit many taxpayers, each with its own turnover flag."""
    args = ctx.args
    large_buyers = args.large_buyers
    if large_buyers and large_buyers.lower().endswith(".csv"):
        large_buyers = ctx.spark.read.csv(large_buyers, header=True)
    return book_audits.run_book_audits(
        ctx.spark, args.source, args.output, large_buyers, ctx.classifier, ctx.options
    )


def run_book_changes(ctx: CommandContext) -> JobResult:
    """Audit again only the taxpayers whose files have changed."""
    return book_audits.reaudit_changed_books(
        ctx.spark, ctx.args.source, ctx.args.output, ctx.options
    )


def run_book_registers(ctx: CommandContext) -> JobResult:
    """Deliver each taxpayer its workbooks of expenses, booked tax and filed tax."""
    return book_deliveries.export_registers(
        ctx.spark, ctx.args.source, ctx.args.output, ctx.options
    )


def run_book_discrepancies(ctx: CommandContext) -> JobResult:
    """Deliver each taxpayer its workbooks of what it must correct."""
    return book_deliveries.export_discrepancies(
        ctx.spark, ctx.args.source, ctx.args.output, ctx.options
    )


def run_validate(ctx: CommandContext) -> JobResult:
    """Split the daybook into clean and quarantined lines."""
    return maintenance.validate_daybook(ctx.spark, ctx.args.source, ctx.args.output)


def run_merge(ctx: CommandContext) -> JobResult:
    """Merge a feed of voucher changes into the stored daybook."""
    return maintenance.merge_changes(
        ctx.spark, ctx.step_inputs.daybook, ctx.args.source, ctx.args.output
    )


def run_restate(ctx: CommandContext) -> JobResult:
    """Merge a feed of voucher changes and restate the tax due."""
    args = ctx.args
    return maintenance.restate_withholding(
        ctx.spark, ctx.step_inputs, args.source, args.output, ctx.options
    )


LOADERS = {
    "daybooks": ingest.ingest_daybooks,
    "ledgers": ingest.ingest_ledger_masters,
    "returns": ingest.scan_return_blocks,
    "rules": ingest.ingest_rules,
}


def run_ingest(ctx: CommandContext) -> JobResult:
    """Load many exported files of one kind into a table."""
    return LOADERS[ctx.args.kind](ctx.spark, ctx.args.source, ctx.args.output)


STREAMS: dict[str, type[StreamJob]] = {
    "booked-tax": BookedTaxStream,
    "vendor-totals": VendorTotalsStream,
    "threshold-alerts": ThresholdAlertStream,
    "new-ledgers": NewLedgerStream,
    "voucher-versions": VoucherVersionStream,
    "backdated-changes": BackdatedChangeStream,
    "return-intake": ReturnIntakeStream,
}


def run_stream(ctx: CommandContext) -> JobResult:
    """Keep a table current from a folder in which files arrive."""
    args, job_cls = ctx.args, STREAMS[ctx.args.kind]
    available_kwargs = {
        "inputs": ctx.inputs,
        "options": ctx.options,
        "cache": ctx.inputs.section_cache,
    }
    kwargs = {
        field.name: available_kwargs[field.name]
        for field in fields(job_cls)
        if field.name in available_kwargs
    }
    job = job_cls(
        ctx.spark,
        args.source,
        args.output,
        read_options={"maxBytesPerTrigger": args.batch_bytes},
        **kwargs,
    )
    job.start(
        **({"processingTime": args.every} if args.every else {})
    ).awaitTermination()
    return results.finish_job("Stream caught up", {}, rows=job.result().count())


def _add_input_args(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group(
        "inputs", "Parquet tables, or exported .xlsx, .csv and .docx files"
    )
    for field in fields(AuditInputs):
        group.add_argument(f"--{field.name.replace('_', '-')}", metavar="LOCATION")
    group.add_argument(
        "--jdbc-url", help="fetch the daybook and the master from this database"
    )


def _add_rule_args(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("rules")
    group.add_argument(
        "--large-buyer",
        action="store_true",
        help="last year's turnover exceeded 10 crore",
    )
    group.add_argument(
        "--booked-once",
        action="store_true",
        help="do not repeat booked tax on every section row",
    )
    group.add_argument(
        "--filed-once",
        action="store_true",
        help="do not repeat filed tax for names that share a PAN",
    )
    group.add_argument(
        "--per-company-year",
        action="store_true",
        help="apply limits per company and fiscal year",
    )


def _add_classifier_args(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group(
        "classifiers", "asked in this order about ledgers that the cache lacks"
    )
    group.add_argument(
        "--replies", metavar="LOCATION", help="a log of earlier model replies"
    )
    group.add_argument(
        "--keywords", metavar="LOCATION", help="a table of keyword rules"
    )
    group.add_argument(
        "--learned",
        action="store_true",
        help="the model that 'train' stored in the output folder",
    )
    group.add_argument(
        "--hosted",
        nargs=3,
        metavar=("URL", "MODEL", "KEY_VARIABLE"),
        help="a chat-completions service",
    )
    group.add_argument(
        "--rate",
        type=float,
        default=HostedModel.calls_per_minute,
        help="its calls per minute",
    )


def _add_book_folder_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("source", help="the directory of book folders")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="katauti", description="Audit tax deducted at source."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable[[CommandContext], JobResult], *option_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--output", required=True, help="folder for the job's tables"
        )
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    audit_parser = add_command(
        "audit", run_audit, _add_input_args, _add_rule_args, _add_classifier_args
    )
    audit_parser.add_argument(
        "--extract",
        action="store_true",
        help="land the daybook and master even if they are there",
    )
    audit_parser.add_argument(
        "--resume",
        action="store_true",
        help="reuse the steps that a stopped run finished",
    )
    add_command("extract", run_extract, _add_input_args)
    add_command("sections", run_sections, _add_input_args, _add_classifier_args)
    add_command("withholding", run_withholding, _add_input_args, _add_rule_args)
    add_command("books", run_books, _add_input_args, _add_rule_args)
    add_command("returns", run_returns, _add_input_args)
    add_command("filing", run_filing, _add_rule_args)
    add_command("export", run_export)
    add_command("train", run_train, _add_input_args)
    add_command("book-folders", run_book_folders, _add_book_folder_args, _add_rule_args)
    add_command(
        "book-sections", run_book_sections, _add_book_folder_args, _add_classifier_args
    )
    book_audits_parser = add_command(
        "book-audits",
        run_book_audits,
        _add_book_folder_args,
        _add_rule_args,
        _add_classifier_args,
    )
    book_audits_parser.add_argument(
        "--large-buyers",
        metavar="LOCATION",
        help="a table or CSV file of book and large_buyer",
    )
    add_command("book-changes", run_book_changes, _add_book_folder_args, _add_rule_args)
    add_command(
        "book-registers", run_book_registers, _add_book_folder_args, _add_rule_args
    )
    add_command(
        "book-discrepancies",
        run_book_discrepancies,
        _add_book_folder_args,
        _add_rule_args,
    )
    add_command("validate", run_validate).add_argument(
        "source", help="the daybook table"
    )
    add_command("merge", run_merge, _add_input_args).add_argument(
        "source", help="the table of changes"
    )
    add_command("restate", run_restate, _add_input_args, _add_rule_args).add_argument(
        "source", help="the table of changes"
    )
    ingest_parser = add_command("ingest", run_ingest)
    ingest_parser.add_argument("kind", choices=LOADERS)
    ingest_parser.add_argument(
        "source", help="a folder of files, or a table with one row per file"
    )
    stream_parser = add_command("stream", run_stream, _add_input_args, _add_rule_args)
    stream_parser.add_argument("kind", choices=STREAMS)
    stream_parser.add_argument("source", help="the folder in which files arrive")
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, like '5 minutes'; else catch up and stop",
    )
    stream_parser.add_argument(
        "--batch-bytes", default=str(64 << 30), help="the most input per micro-batch"
    )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command, print its metrics as JSON, and return the exit code."""
    try:
        result = args.job(CommandContext(spark, args))
    except AuditError as error:
        print(error, file=sys.stderr)
        return 1
    print(json.dumps(result.figures, default=str))
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("katauti").setLevel(logging.INFO)
    return run(build_session(), args)
