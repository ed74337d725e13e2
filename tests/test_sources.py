"""Reading a corpus folder tree and round-tripping saved models."""

import os
import tempfile

from wordcast.sources.corpus import read_corpus_files, tag_source
from wordcast.sources.models import load_snapshot, read_snapshot, save_model
from wordcast.storage import fresh_path


def _write(root, rel, lines):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_read_corpus_files_by_pattern(spark):
    root = tempfile.mkdtemp(prefix="corpus-tree-")
    # Made-up corpus lines for the test.
    _write(root, "final/en_US/en_US.blogs.txt", ["First line", "", "Third  line"])
    _write(root, "final/de_DE/de_DE.news.txt", ["Erste Zeile", "Zweite Zeile"])
    _write(root, "final/en_US/README.txt", ["not corpus"])
    _write(root, "final/de_DE/de_DE.news.txt.bak", ["backup"])
    _write(root, "__MACOSX/final/en_US/._en_US.blogs.txt", ["resource fork"])
    _write(root, "final/fi_FI/notes.md", ["notes"])
    rows = sorted(
        (r["lang"], r["source"], r["line_no"], r["text"])
        for r in tag_source(read_corpus_files(spark, root)).collect()
    )
    assert rows == [
        ("de", "DE.news", 0, "Erste Zeile"),
        ("de", "DE.news", 1, "Zweite Zeile"),
        ("en", "US.blogs", 0, "First line"),
        ("en", "US.blogs", 1, ""),
        ("en", "US.blogs", 2, "Third  line"),
    ]


def test_csv_snapshot_round_trip(spark):
    model = spark.createDataFrame(
        [
            ("null", 1, 1, 0.2, "", "null"),
            ("nan", 2, 1, 0.4, "", "nan"),
            ("NA", 2, 1, 0.4, "", "NA"),
            ('a,"b c', 3, 2, 1.0, 'a,"b', "c"),
            ("größe straße", 1, 2, 0.5, "größe", "straße"),
        ],
        "ngram string, n int, frequency bigint, prop double, context string, next_word string",
    )
    for fmt in ("csv", "parquet"):
        path = save_model(model, fresh_path(spark, f"snapshot-{fmt}"), fmt)
        back = read_snapshot(spark, path, fmt).select(*model.columns)
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, model.collect()))
        loaded = load_snapshot(spark, path, fmt)
        assert loaded.count() == 5
