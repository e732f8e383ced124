"""Texts that look like leaks or secrets but are none, and workers without this package."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

from eventlake.llm.credentials import linked_spans, strong_spans
from eventlake.llm.decontaminate import find_leaks


def test_a_repeated_phrase_is_no_leak(spark):
    question = "the quiet river bends near our old mill and then it runs slowly past seven green meadows before dawn"
    phrase = " ".join(question.split()[:8])
    texts = [(1, (phrase + " . ") * 9), (2, "they said " + question + " and left")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    leaks = find_leaks(docs, spark.createDataFrame([(7, question)], "item_id long, text string"))
    assert [(r.doc_id, r.item_id) for r in leaks.collect()] == [(2, 7)]


def test_an_identifier_or_address_is_not_its_own_secret():
    # Made-up values that only look like credentials.
    value, other = "q8ZtR3vLw0PxY7kNs2BdF5hJ", "Zk4Wm9TqB1xVc6LgR8pYd3Hs"
    address = "https://example.com/wiki/History_of_the_Roman_Empire_2019"
    kinds = lambda text: sorted(kind for _, kind, _ in linked_spans(text, strong_spans(text)))
    assert kinds(f"client_id: {value}") == [] and kinds(address) == []
    assert kinds(f"client_id: {value} {other}") == [3, 4]
    assert kinds(f"{address} {other}") == [4, 5]


def test_tasks_need_no_copy_of_the_package(tmp_path):
    """Runs in a process of its own, whose workers start in a folder without the package."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    script = """
        import sys
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
        sys.path.insert(0, sys.argv[1])
        from eventlake.llm import personal, quality
        texts = [(i, f"call +49 30 1234567{i} or write to a{i}@example.org, word {i}") for i in range(40)] + [(99, "")]
        docs = spark.createDataFrame(texts, "doc_id long, text string")
        labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(40)], "doc_id long, quality int")
        scores = {r.doc_id: r.score for r in quality.score_documents(docs, labels).collect()}
        assert len(scores) == 41 and 0.5 < scores[99] < 1, scores
        assert sum(r.n_email for r in personal.find_personal_data(docs).collect()) == 40
        """
    path = tmp_path / "job.py"
    path.write_text(textwrap.dedent(script))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, str(path), root], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-3000:]
