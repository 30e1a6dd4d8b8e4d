"""Importing the service's text files."""

from __future__ import annotations

from marquee.plans import imports


def test_csv_fields_are_found_by_name_and_keep_their_text(spark, tmp_path):
    (tmp_path / "movies.csv").write_text('genres,movieId,title\nDrama,1,"A ""b"", \\c\nd "\n,x,""\n', encoding="utf-8", newline="")
    (tmp_path / "ratings.csv").write_text("userId,movieId,rating\n7,1, 4.0\n7,,abc\n")
    (tmp_path / "tags.csv").write_text("userId,movieId,tag,timestamp\n7,1, so good ,0\n")
    found = {tuple(r) for r in imports.import_csv_dataset(spark, str(tmp_path)).collect()}
    assert found == {
        ("movies", None, 1, 'A "b", \\c\nd ', "Drama", None, None),
        ("movies", None, None, None, None, None, None),
        ("ratings", 7, 1, None, None, 4.0, None),
        ("ratings", 7, None, None, None, None, None),
        ("tags", 7, 1, None, None, None, " so good "),
    }


def test_review_records_without_a_source_take_their_files_name(spark, tmp_path):
    (tmp_path / "day.json").write_text('[{"id": 5,\n "text": ""},\n{"source_file": "other", "votes": {"up": 2}}]')
    found = {(r.id, r.source_file, r.text, r.votes_up, r.votes_down) for r in imports.import_review_json(spark, str(tmp_path)).collect()}
    assert found == {(5, "day.json", "", None, None), (None, "other", None, 2, None)}


def test_broken_review_lines_tell_their_reason(spark, tmp_path):
    lines = ["1\tgood\t1", "-2\t\t0", "3\tno label\t", "4\ta\tb\t1", "", "x\ty\t1", "9999999999999999999\ty\t1", '5\t"\t1']
    (tmp_path / "a.txt").write_text("id\tdocument\tlabel\n" + "\n".join(lines) + "\n")
    found = {r.line: (r.reason, r.id, r.document, r.label) for r in imports.import_reviews_tsv(spark, str(tmp_path)).collect()}
    whole = [(None, 1, "good", 1), (None, -2, None, 0), (None, 5, '"', 1)]
    broken = [(reason, None, None, None) for reason in ("bad_label", "fields", "fields", "bad_id", "bad_id")]
    assert found == dict(zip(lines, [*whole[:2], *broken, whole[2]]))
