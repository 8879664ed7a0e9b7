"""End-to-end pipeline tests, using synthetic documents that exercise each stage."""

from pathlib import Path

import corpus_pipeline
from tests.llm.texts import (
    documents,
    collect_sorted_by_doc_id,
    generate_words,
    generate_text,
)


def test_output_reflects_every_stage(spark, tmp_path, piece_library):
    footer = generate_text(1, 8)
    item = generate_text(2, 20)
    original = generate_words(3, 200)
    texts = [
        f"{generate_text(4, 80)}\n{footer}",
        "too short",
        f"{generate_text(5, 80)}\n{footer} today",
        " ".join(original),
        " ".join(["two", "new", *original]),
        f"{generate_text(6, 80)} {item}",
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    documents(spark, [item], "item_id").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    rows = collect_sorted_by_doc_id(
        corpus_pipeline.run(spark, str(tmp_path), output=str(tmp_path / "ids"))
    )

    expected = {0: texts[0], 2: generate_text(5, 80), 3: texts[3]}
    assert [(row.doc_id, row.decoded) for row in rows] == list(expected.items())
    assert [row.ids for row in rows] == piece_library.encode(list(expected.values()))
    assert not list(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("*corpus-stages*")
    )


def test_drops_contaminated_documents_even_after_line_dedup(spark, tmp_path):
    items = [
        f"{generate_text(1, 9)}\n{generate_text(2, 30)}\n{generate_text(3, 9)}",
        f"{generate_text(4, 4)}\n{generate_text(5, 27)}\n{generate_text(6, 6)}",
    ]
    texts = [
        f"{generate_text(10 + n, 60)} {items[n // 2]} {generate_text(20 + n, 60)}"
        for n in range(4)
    ]
    docs = documents(spark, [*texts, generate_text(30, 120)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    documents(spark, items, "item_id").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    rows = collect_sorted_by_doc_id(
        corpus_pipeline.run(spark, str(tmp_path), output=str(tmp_path / "ids"))
    )

    assert corpus_pipeline.apply_quality_rules(spark, docs, str(tmp_path)).count() == 5
    assert [row.doc_id for row in rows] == [4]
