"""Caller-supplied models and file extraction on small inputs built in the test."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

from cohortlens.operators import models as MD


def _reverse_or_fail(prompt: str) -> str:
    """A made-up text model: reverses the prompt, fails on prompts asking it to fail."""
    if "fail" in prompt:
        raise RuntimeError("model error")
    return prompt[::-1]


def test_annotate_answers_each_distinct_prompt_and_joins_back(spark):
    rows = [(1, "abc"), (2, "abc"), (3, "please fail"), (4, None), (5, "xyz")]
    df = spark.createDataFrame(rows, "id long, prompt string")
    out = {r["id"]: r for r in MD.annotate(df, "prompt", _reverse_or_fail).collect()}
    assert out[1]["reply"] == out[2]["reply"] == "cba" and out[1]["error"] is None
    assert out[3]["reply"] is None and "model error" in out[3]["error"]
    assert out[4]["reply"] is None and out[4]["error"] is None
    assert out[5]["reply"] == "zyx" and len(out) == 5


def test_stored_replies_are_not_asked_for_again(spark, tmp_path):
    store, asked = str(tmp_path / "replies"), tmp_path / "asked"
    asked.mkdir()

    def ask(works: bool):
        def model(prompt: str) -> str:
            with open(asked / prompt, "a") as f:
                f.write("x")
            if prompt == "late" and not works:
                raise RuntimeError("too busy")
            return prompt.upper()
        return model

    def replies(rows, works):
        out = MD.annotate(spark.createDataFrame(rows, "id long, prompt string"), "prompt", ask(works), "said", store)
        out.count()  # computing the result again calls no model
        return {r["id"]: (r["said"], r["error"]) for r in out.collect()}

    assert replies([(1, "a"), (2, "late"), (3, None)], False) == {1: ("A", None), 2: (None, "RuntimeError: too busy"), 3: (None, None)}
    assert replies([(1, "a"), (2, "late"), (4, "b")], True) == {1: ("A", None), 2: ("LATE", None), 4: ("B", None)}
    assert {f.name: len(f.read_text()) for f in asked.iterdir()} == {"a": 1, "late": 2, "b": 1}


def test_embed_builds_one_vector_per_row(spark):
    def make():
        return lambda texts: [[float(len(t)), 1.0] for t in texts]

    df = spark.createDataFrame([(1, "ab"), (2, None), (3, "abcd")], "id long, text string")
    out = {r["id"]: r["embedding"] for r in MD.embed(df, "text", make, batch=2).collect()}
    assert out == {1: [2.0, 1.0], 2: [0.0, 1.0], 3: [4.0, 1.0]}


def test_extract_documents_reads_text_and_docx_and_reports_failures(spark):
    folder = tempfile.mkdtemp(prefix="extract-")
    with open(os.path.join(folder, "a.md"), "w", encoding="utf-8") as f:
        f.write("# Title\nbody text é")
    with open(os.path.join(folder, "b.txt"), "wb") as f:
        f.write(b"bad \xff byte")
    buf = io.BytesIO()
    ns = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("word/document.xml", f'<w:document xmlns:w="{ns}"><w:body><w:p><w:r><w:t>First</w:t></w:r></w:p>'
                                        f'<w:p><w:r><w:t>Second</w:t></w:r></w:p></w:body></w:document>')
    with open(os.path.join(folder, "c.docx"), "wb") as f:
        f.write(buf.getvalue())
    with open(os.path.join(folder, "d.docx"), "wb") as f:
        f.write(b"not a zip")
    with open(os.path.join(folder, "e.pdf"), "wb") as f:
        f.write(b"%PDF-1.4")
    out = {os.path.basename(r["path"]): r for r in MD.extract_documents(MD.read_files(spark, folder)).collect()}
    assert out["a.md"]["text"] == "# Title\nbody text é" and out["a.md"]["n_chars"] == 19
    assert out["b.txt"]["text"] == "bad � byte"
    assert out["c.docx"]["text"] == "First\nSecond"
    assert out["d.docx"]["text"] is None and out["d.docx"]["error"]
    assert out["e.pdf"]["error"].startswith("ValueError")
