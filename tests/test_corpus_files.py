"""Reading a folder-per-label corpus from a file system."""

from __future__ import annotations

import os
import tempfile

from newsbeat.sources.corpus import folder_documents, list_corpus_files, read_corpus, validate_corpus


def test_corpus_folder_layout_is_read_like_the_listing(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up corpus files: a valid file, an empty one, a CRLF file, a file
    # one level too deep, a non-text name and a capitalised label folder.
    files = {
        "sport/001.txt": "Goal\n\nMatch report",
        "sport/002.txt": "",
        "Sport/003.txt": "Title\r\n\r\nBody",
        "sport/archive/004.txt": "deep",
        "tech/README.md": "notes",
        "tech/005.txt": "Café chips",
    }
    for rel, text in files.items():
        full = os.path.join(root, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    listed = list_corpus_files(spark, root)
    uri_root = listed.first().path.split("/sport/")[0].split("/Sport/")[0].split("/tech/")[0]
    docs = {r.path.rsplit("/", 2)[-2] + "/" + r.path.rsplit("/", 1)[-1]: (r.label, r.text)
            for r in read_corpus(listed, uri_root).collect()}
    assert docs == {"sport/001.txt": ("sport", "Goal\n\nMatch report"), "sport/002.txt": ("sport", ""),
                    "Sport/003.txt": ("Sport", "Title\r\n\r\nBody"), "tech/005.txt": ("tech", "Café chips")}
    status = {r.path.split(uri_root + "/")[1]: r.status for r in validate_corpus(listed, uri_root).collect()}
    assert status["sport/archive/004.txt"] == "wrong_depth" and status["tech/README.md"] == "not_txt"
    assert status["sport/002.txt"] == "empty" and status["sport/001.txt"] == "ok"


def test_corpus_folder_is_read_by_all_cores(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{root}/sport")
    for i in range(64):
        with open(f"{root}/sport/{i}.txt", "w", encoding="utf-8") as fh:
            fh.write(f"Match report {i:02d}")
    docs = folder_documents(spark, root)
    assert docs.count() == 64
    assert docs.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
