from floodlens.llm.html_text import extract_text, visible_text

PAGE = """<!DOCTYPE html><title>no</title><style>p{}</style><body><h1>Top</h1><p>One <b>two</b>&nbsp;&amp;
 three<p>Next<br>line<ul><li>a<li>b<ol><li>c<li>d</ol><li>e</ul><table><caption>Cap</caption>
<tr><th>Name<th>Size<tr><td>apple<td>3<tr><td colspan=2>wide<tr><td>a<br>b<td>z</table>
<div hidden>no</div><div style="Display : none"><p>no</div><!-- no --><script>if (a < b) "</p>"</script>
<pre>  x
   y</pre>end<details><summary>More</summary>no</details><noscript>no</noscript>"""
TEXT = """Top

One two & three

Next
line

- a
- b
  1. c
  2. d
- e

Cap

Name   Size
apple  3
wide
a      z
b

  x
   y

end
More"""


def test_layout():
    assert visible_text(PAGE) == TEXT


def test_broken_and_odd_pages(spark):
    assert visible_text("<td>a</b></p><li>b</table>c") == "a\n- bc"
    assert visible_text("<p>a<table><tr><td><table><tr><td>in<td>ner</table><td>out</table>b") == "a\n\nin  ner  out\n\nb"
    assert visible_text("<div>" * 3000 + "deep").strip() == "deep"
    rows = [(1, None, "t"), (1, "", "t"), (None, "<script>x", "t"), (2, "plain < text &lt;b>", "t"), (2, "<p>" + "w " * 50000, "t")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = extract_text(pages, ["page_id", "text"]).select("row.page_id", "row.text", "text").collect()
    assert sorted(len(r[2]) for r in found) == [0, 0, 0, 16, 99999]
    assert extract_text(pages.limit(0), ["page_id"]).count() == 0
