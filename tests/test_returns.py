"""Tests for tax return parsing options. The vendor and its PAN are synthetic."""

from katauti.operators.returns import parse_returns
from katauti.options import ReturnLayout
from katauti.schemas import BOOK, RETURN_BLOCKS
from tests.builders import RETURN_HEADER, to_multiset, make_df, return_blocks

DEDUCTION_ROW = ["1-4-2024", "100", "2", "7", "7-5-2024"]


def make_return_df(spark, *blocks):
    return make_df(spark, RETURN_BLOCKS, return_blocks("q1.docx", *blocks))


def test_nonstandard_heading_requires_custom_pattern(spark):
    blocks_df = make_return_df(
        spark, "194C - Works", "194IA - Land", [RETURN_HEADER, DEDUCTION_ROW]
    )
    assert parse_returns(blocks_df).first().section == "194C"
    assert (
        parse_returns(blocks_df, layout=ReturnLayout(heading=r"^(\d{3}[A-Z]*) -"))
        .first()
        .section
        == "194IA"
    )


def test_returns_with_same_filename_are_parsed_per_book(spark):
    book_a_df = make_return_df(
        spark, "194C - Works", [RETURN_HEADER, ["Alpha : AAAPA1111A"], DEDUCTION_ROW]
    )
    book_b_df = make_return_df(
        spark, "194J - Fees", [RETURN_HEADER, [""], DEDUCTION_ROW]
    )
    blocks_df = book_a_df.selectExpr("'a' AS book", "*").union(
        book_b_df.selectExpr("'b' AS book", "*")
    )
    filed_df = parse_returns(blocks_df, BOOK).select("book", "section", "vendor")
    assert to_multiset(filed_df) == to_multiset(
        [("a", "194C", "Alpha"), ("b", "194J", None)]
    )
