"""Keys of surrogates, and archives in folders that are named in different ways."""

import pytest

from lakeworks.llm import surrogates, warc

TEXT = "Write to anna.kern@example.org or anna.kern@example.org today."  # a made-up address


def test_surrogates_depend_on_a_key_that_nobody_else_has(spark):
    docs = spark.createDataFrame([(1, TEXT, "x"), (2, TEXT, "y")], "doc_id long, text string, private string")
    made = lambda key=None: {r.text for r in surrogates.replace_private(docs, key, counts="private").collect()}
    [once], [again], [keyed] = made(), made(), made("a key")
    assert len({TEXT, once, again, keyed}) == 4 and made("a key") == {keyed}
    assert once.split()[2] == once.split()[4]


@pytest.mark.parametrize("name", ["{}", "file:{}", "file://{}"])
def test_archives_in_any_local_folder(spark, tmp_path, name):
    pages = spark.createDataFrame([(i, "http://x/", "<p>é</p>" * i) for i in range(5)], "page_id long, url string, html string")
    archives = warc.write_archives(pages, name.format(tmp_path / "warc"))
    assert {r.record_id: bytes(r.payload).decode() for r in warc.read_archives(archives).collect()} == {str(i): "<p>é</p>" * i for i in range(5)}
