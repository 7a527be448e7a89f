"""Web archives and main-text extraction, on made-up pages."""

import gzip
import hashlib
import io
import itertools

import numpy as np
import pytest

from vellum.llm import extraction, warc
from vellum.llm.labelled_pages import labelled_pages

LONG = "<p>" + "same text " * 20 + "</p>"


def test_archives_round_trip(spark, scratch):
    rows = [(5, "http://a/\r\nx", LONG), (2, "http://b/é", LONG), (9, None, LONG), (3, "u", None), (4, "u", ""), (7, "u", "short"), (8, "u", "short"), (1, "u", "é\r\n\r\nWARC/1.1\r\n" * 30)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string").repartition(3)
    written = warc.write_archives(pages, f"{scratch}/written")
    normal = warc.normalise_archives(spark, written, f"{scratch}/normal")
    got = {r.page_id: r for r in warc.read_archives(spark, normal).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        data, r = (html or "").encode(), got[page]
        first = 2 if html == LONG else page
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if first == page else ("revisit", first))
        assert r.payload == (data if first == page else None)
    assert warc.read_archives(spark, warc.normalise_archives(spark, [], scratch)).count() == 0
    assert warc.write_archives(pages.limit(0), scratch) == []


def test_one_of_several_equal_rows_is_the_response(spark, scratch):
    rows = [(1, "u", LONG)] * 3 + [(1, None, LONG), (1, "v", LONG), (4, "u", LONG), (4, "u", LONG)] + [(2, "u", "short")] * 2 + [(None, "u", LONG)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    for table, first in ((pages, None), (pages.where("url IS NOT NULL"), "u")):
        written = warc.write_archives(table, f"{scratch}/{first}/written")
        got = warc.read_archives(spark, warc.normalise_archives(spark, written, f"{scratch}/{first}/normal")).collect()
        assert sorted(((r.page_id, r.url) for r in got), key=str) == sorted(((r.page_id, r.url) for r in table.collect()), key=str)
        shared = [r for r in got if r.page_id is not None and r.payload_bytes >= 100]
        assert [(r.page_id, r.url, r.payload) for r in shared if r.record_type == "response"] == [(1, first, LONG.encode())]
        assert {r.refers_to for r in shared if r.record_type == "revisit"} == {1}
        assert {r.record_type for r in got if r not in shared} == {"response"}


@pytest.mark.parametrize("payload", [b"a pagE", b"a pag"])
def test_damaged_payloads_are_not_reported_as_right(spark, scratch, payload):
    # The damage is made up for the test: the headers belong to the payload b"a page".
    data = warc.record(1, "u", payload, 6, hashlib.sha256(b"a page").hexdigest(), None, "2020-01-01T00:00:00Z")
    with gzip.open(f"{scratch}/x.warc.gz", "wb") as file:
        file.write(data)
    normal = warc.normalise_archives(spark, [f"file://{scratch}/x.warc.gz"], f"{scratch}/normal")
    with pytest.raises(Exception, match="does not match its headers"):
        warc.read_archives(spark, normal).collect()


def test_records_are_found_in_one_stream_or_many_members():
    records = [warc.record(i, "u", b"x" * size, size, "d", None, "2020-01-01T00:00:00Z") for i, size in enumerate((0, 5, 300_000))]
    for data in (gzip.compress(b"".join(records)), b"".join(map(gzip.compress, records))):
        assert list(warc.split_records(warc.inflate(io.BytesIO(data), 1000))) == records


def test_main_text_leaves_out_everything_around_it(spark):
    page = (
        "<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><nav><a href='/'>Home</a></nav>"
        "<div class='ad'>Buy these very good boots today.</div><article><h1>A  day</h1><p>Fish &amp; chips,<br>\n twice.<p>Then <b>rain</b>.</p>"
        "<div class='advert'>Fly away, cheap as never before.</div><p>End</p></article><section class='comments'><p>I liked this story.</p></section>"
        "<footer>&copy; Us. All rights reserved.</footer></body></html>"
    )
    odd = [None, "", "<", "plain <b", "</p></div>", "<p>" * 300 + "deep", '<div class="x', "<script>never closed"]
    pages = spark.createDataFrame([(i, h, "old") for i, h in enumerate([page, *odd])], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in extraction.extract_text(pages).collect()}
    assert got[0] == "A day\nFish & chips, twice.\nThen rain.\nEnd"
    assert len(got) == 1 + len(odd) and got[1] == got[2] == got[8] == ""


def test_only_elements_without_readable_text_are_skipped():
    page = (
        "<p>a<svg width='1' title='x>y'/>b<SVG/>c<svg viewBox='0'><path d='M0'/><text>no</text></svg>d</p><p>e<math/>f <math><mi>x</mi><mo>=</mo><mn>2</mn></math></p>"
        "<svg-icon name='i'></svg-icon><title-card>g</title-card><p><object data='o'>h</object><script src='s'/>no</script>i<style>no</style></p><p>j</p>"
    )
    assert list(extraction.parse(page).texts.values()) == ["abcd", "ef x=2", "g", "hi", "j"]


def test_class_id_and_role_count_wherever_they_stand():
    long = "style='background: url(data:image/png;base64," + "A" * 5000 + ")' hidden data-state='{\"id\": 1, \"next\": \"/?id=menu class=footer\"}'"
    for names in ("class='x ad'", 'ID = "advert-1"', "role=banner"):
        plain, after = (extraction.parse(f"<div {before} {names}>Buy boots.</div>").features for before in ("", long))
        assert plain == after and (extraction.FEATURES.index("advert"), 1.0) in after[1]


def test_sum_product_equals_enumeration():
    draw = np.random.default_rng(6)
    tree = extraction.Tree([-1, 0, 0, 1, 1, 2], [0, 1, 1, 2, 2, 2], [((i, 1.0),) for i in range(6)], {}, [0] * 6)
    weights, edge = draw.normal(size=len(extraction.FEATURES)), draw.normal(size=(2, 2))
    total, marginal = 0.0, np.zeros(6)
    for states in itertools.product((0, 1), repeat=6):
        weight = np.exp(sum(weights[i] * s for i, s in enumerate(states)) + sum(edge[states[tree.parents[i]], states[i]] for i in range(1, 6)))
        total += weight
        marginal += weight * np.array(states)
    belief, _ = extraction.sum_product(extraction.join_trees([tree]), weights, edge)
    assert np.allclose(belief[:, 1], marginal / total)


def test_ordinary_variations_lose_no_article_text():
    """Made-up pages whose articles look different from the marked ones."""
    menu, foot = "<nav><a href=/>Home</a> <a href=/n>News</a></nav>", '<aside class="related"><ul><li><a href=/q>Other story</a></li></ul></aside><footer>Copyright</footer>'
    pages = {
        "<article><p>One sentence.</p></article>": "One sentence.",
        "<article><h1>Title</h1><p data-x=it's>It's the first.</p><p title=a'b>Don't lose me.</p></article>": "Title\nIt's the first.\nDon't lose me.",
        '<article><h1>Title</h1><p>Two photos.</p><div class="side-by-side"><p>Left and right are alike.</p></div></article>': "Title\nTwo photos.\nLeft and right are alike.",
        "<article><h1>Title</h1><p>A long story.</p><h2>Sources</h2><ul><li><a href=x>First book</a></li><li><a href=y>Second book</a></li></ul></article>":
            "Title\nA long story.\nSources\nFirst book\nSecond book",
    }
    model = extraction.train_extractor(labelled_pages())
    assert model.texts(list(pages)) == list(pages.values())
    assert model.texts([menu + page + foot for page in pages]) == list(pages.values())
