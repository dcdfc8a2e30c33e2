"""Genre operators on the golden catalogue."""

from __future__ import annotations

from revlens.operators import genres as G
from revlens.operators import itemsets as I
from revlens.sources import books as B

from tests.test_books_parser import GOOD


def books(spark):
    return B.parse_books(spark.createDataFrame([(v,) for v in GOOD], "value string"))


def test_distinct_and_count(spark):
    b = books(spark)
    assert {r.genre for r in G.distinct_genres(b).collect()} == {"Fiction", "Fantasy", "", "History", "fiction"}
    assert G.genre_book_count(b, "Fantasy").first().book_count == 2
    assert G.genre_book_count(b, "absent").first().book_count == 0


def test_rank_listed_ties_in_reverse_list_order(spark):
    got = [tuple(r) for r in G.rank_listed(books(spark), ["History", "absent", "fiction", "Fiction"]).collect()]
    assert got == [("Fiction", 3), ("fiction", 1), ("History", 1), ("absent", 0)]


def test_three_rankings_agree(spark):
    b = books(spark)
    expected = [("Fiction", 3), ("Fantasy", 2), ("", 1), ("History", 1), ("fiction", 1)]
    from_index = [tuple(r) for r in G.rank_from_index(G.genre_index(b)).collect()]
    assert from_index == expected
    assert sorted(tuple(r) for r in G.genre_counts(b).collect()) == sorted(expected)
    assert [tuple(r) for r in G.rank_by_count(b).collect()] == expected


def test_index_holds_whole_books(spark):
    index = isbns_by_genre(G.genre_index(books(spark)))
    assert index == {"Fiction": ["111", "444", "9.78E+12"], "Fantasy": ["111", "555"],
                     "History": ["9.78E+12"], "": ["444"], "fiction": ["444"]}


def test_dense_rank(spark):
    got = {r.genre: r.rank for r in G.genre_rank_dense(books(spark)).collect()}
    assert got == {"Fiction": 1, "Fantasy": 2, "": 3, "History": 3, "fiction": 3}


def test_cooccurrence_and_case_variants(spark):
    b = books(spark)
    pairs = {(r.genre_a, r.genre_b): r.books for r in I.genre_cooccurrence(b).collect()}
    assert pairs[("Fantasy", "Fiction")] == 1
    assert pairs[("", "Fiction")] == 1 and pairs[("", "fiction")] == 1
    variants = [tuple(r) for r in G.genre_case_variants(b).collect()]
    assert variants == [("fiction", ["Fiction", "fiction"], 3)]


def test_itemsets_and_rules_match_brute_force(spark):
    import itertools

    b = books(spark)
    carried = [set(r.genres) for r in b.collect()]
    n = len(carried)
    universe = sorted(set().union(*carried))
    expected = {}
    for size in (1, 2, 3):
        for combo in itertools.combinations(universe, size):
            support = sum(1 for c in carried if set(combo) <= c)
            if support / n >= 0.2:
                expected[combo] = support
    mined = I.frequent_genre_sets(b, 0.2, 3)
    assert {tuple(r.items): r.support for r in mined.collect()} == expected

    want_rules = {}
    for items, support in expected.items():
        if len(items) < 2:
            continue
        for g in items:
            ante = tuple(x for x in items if x != g)
            confidence = support / expected[ante]
            if confidence >= 0.5:
                want_rules[(ante, g)] = (support, round(confidence, 9),
                                         round(confidence / (expected[(g,)] / n), 9))
    got_rules = {
        (tuple(r.antecedent), r.consequent): (r.support, round(r.confidence, 9), round(r.lift, 9))
        for r in I.genre_rules(mined, n, 0.5).collect()
    }
    assert got_rules == want_rules


def test_catalogue_report_writes_every_table(spark):
    import tempfile

    from revlens.plans.catalog import catalogue_report

    lines = spark.createDataFrame([(v,) for v in GOOD + ["", "A,d,,f,1, 9 pages,4.0,1,1,T,G,u"]], "value string")
    out = tempfile.mkdtemp(prefix="run-catalogue-", dir="/tmp")
    ranking = [tuple(r) for r in catalogue_report(lines, out).collect()]
    assert ranking == [("Fiction", 3), ("Fantasy", 2), ("", 1), ("History", 1), ("fiction", 1)]
    assert spark.read.parquet(f"{out}/quarantine").count() == 2
    assert spark.read.parquet(f"{out}/genres").count() == 5
    index = isbns_by_genre(spark.read.parquet(f"{out}/genre_index"))
    assert index["Fiction"] == ["111", "444", "9.78E+12"]


def isbns_by_genre(index):
    """Sorted ISBNs of each genre over all parts of an index."""
    found = {}
    for row in index.collect():
        found.setdefault(row.genre, []).extend(book.book_isbn for book in row.books)
    return {genre: sorted(isbns) for genre, isbns in found.items()}


def test_no_index_part_exceeds_its_bound(spark):
    many = spark.range(0, 95, 1, 1).selectExpr("cast(id as string) book_isbn", "array('Fiction') genres")
    index = G.genre_index(many, ["book_isbn"], part_books=10)
    assert sorted(len(r.books) for r in index.collect()) == [5] + [10] * 9
    assert [tuple(r) for r in G.rank_from_index(index).collect()] == [("Fiction", 95)]
