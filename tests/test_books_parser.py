"""The book-line parser: golden lines, invalid lines, and the field-split rule."""

from __future__ import annotations


import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from revlens.plans import catalog
from revlens.sources import books as B

GOOD = [
    'Ann|Bob,"Long, ""odd"" tale",First,Hardcover,111,374 pages,4.33,100,10,Alpha,Fantasy|Fiction|Fantasy,a.jpg',
    ",,,,,,,,,,,",
    'Cy|Cy,plain,,Paperback,9.78E+12,1 page, 3.5 , 7 ,2,"Beta, Two",Fiction|History|,b.jpg',
    "Di,d,,ebook,444,12,5,1,1,Gamma,Fiction||fiction,c.jpg,extra",
    "Ed,e,,ebook,555,9 pages,2.0,3,1,Delta,Fantasy,d.jpg",
]

BAD = {
    ",".join(B.BOOK_COLUMNS): "bad_pages",
    "A,d,,f,1,9 pages,4.0,1,1,T,G": "too_few_fields",
    "A,d,,f,1, 9 pages,4.0,1,1,T,G,u": "bad_pages",
    "A,d,,f,1,9 pages, ,1,1,T,G,u": "bad_rating",
    "A,d,,f,1,9 pages,4.0,12.5,1,T,G,u": "bad_rating_count",
    "A,d,,f,1,9 pages,4.0,1,2147483648,T,G,u": "bad_review_count",
    'A,"open,,f,1,9 pages,4.0,1,1,T,G,u': "too_few_fields",
    "": "too_few_fields",
}


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_golden_lines(spark):
    rows = B.parse_books(lines(spark, GOOD)).collect()
    assert [r.book_authors for r in rows] == [["Ann", "Bob"], [], ["Cy", "Cy"], ["Di"], ["Ed"]]
    assert [r.book_pages for r in rows] == [374, 0, 1, 12, 9]
    assert [r.book_rating for r in rows] == [4.33, 0.0, 3.5, 5.0, 2.0]
    assert [r.genres for r in rows] == [
        ["Fantasy", "Fiction"], [], ["Fiction", "History"], ["Fiction", "", "fiction"], ["Fantasy"],
    ]
    assert rows[0].book_desc == '"Long, ""odd"" tale"'
    assert rows[1].book_desc == "" and rows[1].image_url == ""
    assert rows[2].book_isbn == "9.78E+12" and rows[2].book_title == '"Beta, Two"'
    assert rows[3].image_url == "c.jpg"


@pytest.mark.parametrize("line", sorted(BAD))
def test_invalid_line_fails_even_when_pruned(spark, line):
    with pytest.raises(Exception, match="invalid book line"):
        B.parse_books(lines(spark, GOOD + [line])).select("genres").collect()


def test_invalid_lines_dropped_and_quarantined(spark):
    df = lines(spark, GOOD + sorted(BAD))
    assert B.ingest_books(df).count() == len(GOOD)
    got = {(r.value, r.reason) for r in B.quarantine_lines(df).collect()}
    assert got == set(BAD.items())


def split_by_counting(line: str) -> list[str]:
    """Split at each comma that an even number of quotes follows."""
    fields = [""]
    for i, char in enumerate(line):
        if char == "," and line.count('"', i) % 2 == 0:
            fields.append("")
        else:
            fields[-1] += char
    return fields


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet='a,"| ', max_size=12), min_size=1, max_size=8))
def test_split_matches_rule(spark, samples):
    df = lines(spark, samples).select("value", B.split_fields(B.F.col("value")).alias("f"))
    for r in df.collect():
        assert r.f == split_by_counting(r.value), r.value


def test_tokeniser_runs_in_one_plan_node(spark):
    books = B.ingest_books(lines(spark, GOOD)).where("book_rating > 1").select("genres")
    plan = books._jdf.queryExecution().executedPlan().toString()
    nodes = [line for line in plan.splitlines() if "regexp_extract_all" in line]
    assert len(nodes) == 1


def test_strict_job_takes_the_curated_catalogue_and_no_broken_line(spark, sf001):
    assert catalog.books_parse(spark, sf001).count() == spark.read.parquet(f"{sf001}/catalogue_lines.parquet").count()
    broken = spark.read.parquet(f"{sf001}/book_lines.parquet")
    with pytest.raises(Exception, match="invalid book line"):
        B.parse_books(broken, on_error="fail").select("book_title").collect()
