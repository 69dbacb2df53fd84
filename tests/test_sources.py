"""Readers of text files and page folders."""

import pytest
from ferrule.sources.pages import read_page_folder


def test_page_folder_keeps_empty_pages_and_exact_names(spark, tmp_path):
    folder = tmp_path / "pages"
    folder.mkdir()
    # Made-up pages for the test.
    (folder / "Page-One.v2").write_text("Hello, world")
    (folder / "empty").write_text("")
    (folder / "with space").write_text("ünïcode")
    (folder / "c++").write_text("plus")
    (folder / "a%20b").write_text("percent")
    got = {r.doc_id: r.text for r in read_page_folder(spark, str(folder)).collect()}
    assert got == {"Page-One.v2": "Hello, world", "empty": "", "with space": "ünïcode", "c++": "plus", "a%20b": "percent"}
    (folder / "_hidden").write_text("lost otherwise")
    with pytest.raises(ValueError, match="_hidden"):
        read_page_folder(spark, str(folder))
