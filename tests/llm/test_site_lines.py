"""Boilerplate lines: removed where they spread over sites, kept once."""

from workwarrant.llm import site_lines as s


def test_lines_on_many_sites_stay_once(documents):
    rows = [(i, f"own line {i}\n  Follow us! \nrare", f"site{i}") for i in range(12)]
    rows += [(20 + i, f"text {i}\none site says this", "site0") for i in range(40)]
    rows += [(90, None), (91, ""), (92, "\n\nFollow us!"), (93, "nine"), *[(100 + i, "nine", f"site{i}") for i in range(9)]]
    out = {r.doc_id: r for r in s.drop_boilerplate(documents(rows), min_sites=10).collect()}
    assert len(out) == len(rows)
    assert out[0].text == rows[0][1] and out[5].text == "own line 5"
    assert out[5].n_removed_lines == 2 and out[92].text == "\n"
    assert out[30].text == "text 10\none site says this"
    assert out[90].text is None and out[91].text == "" and out[104].text == "nine"


def test_repeated_rows_and_extra_columns(documents):
    docs = documents([(1, "a\nb"), (1, "a\nb")]).withColumnRenamed("n_chars", "line").withColumnRenamed("lang", "site")
    out = s.drop_boilerplate(docs, min_sites=2)
    assert out.count() == 2 and {"line", "site"} <= set(out.columns)
    assert s.drop_boilerplate(documents([]), min_sites=2).count() == 0
