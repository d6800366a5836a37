"""Main text of made-up pages whose layouts the model has not seen."""

import time

import pytest

from lakeworks.llm import page_text

UNSEEN = [
    """<html><head><title>Bees</title></head><body class="home"><div id="top-navigation"><a href=a>Home</a> | <a href=b>Garden</a></div><div class="main-content" data-main>
    <h1>Bees in the city</h1><p>More than ninety hives stand on the roofs of the town.</p><figure><img src=x><figcaption>A hive in June.</figcaption></figure>
    <p>The honey is sold at the market.</p><div class="share-links" data-other>Share</div></div><div class="comments-area"><p>I have two hives too, and they do well.</p></div>
    <div class="site-footer">&copy; City Garden</div></body></html>""",
    """<html><body><div><span><a href=a>News</a></span><span><a href=b>Shop</a></span></div><div data-main><div>The swimming pool opens in May, says the council.</div>
    <div>It was closed for two years because of a leak.</div></div><div>Copyright Pool News</div></body></html>""",
    """<html><body><header role="banner"><p>The Daily Letter</p></header><section class="article-body" data-main><h2>A new bridge</h2><p>Work on the bridge has begun.</p>
    <table><tr><th>Length</th><td>80 m</td></tr></table><aside data-other><p>Related: the old bridge</p></aside><p>It will take two years.</p></section>
    <div class="cookie-banner">This page uses cookies. <button>Fine</button></div><footer><ul><li><a href=x>Imprint</a></li></ul></footer></body></html>""",
    """<html><body><table><tr><td class="leftcol"><a href=a>Index</a><br><a href=b>Guestbook</a></td><td class="story-text" data-main><h3>My summer</h3><p>We drove to the lake in an old van.</p>
    <blockquote>It broke down twice!</blockquote><p>Pictures will follow.</p></td></tr></table><center>You are visitor 1024</center></body></html>""",
    """<html><body><nav class="mega-menu"><ul><li><a href=a>World</a></li></ul></nav><div id="page"><section class="lead-story" data-main><h1>Ferry strike ends</h1><p>Boats sail again from Friday.</p>
    <div class="inline-promo" data-other><p>Subscribe now for one euro.</p></div><ul><li>First boat at six</li><li>Last boat at ten</li></ul><p>Unions and owners agreed on Wednesday night.</p></section>
    <section class="reader-comments"><p>About time, if you ask me.</p></section></div><footer class="legal"><p>All rights reserved.</p></footer></body></html>""",
]


def test_most_blocks_of_unseen_layouts_are_right():
    model = page_text.default_model()
    right = [int(b.main) == label for page in UNSEEN for blocks in [page_text.blocks_of(page)] for b, label in zip(blocks, model.label(blocks))]
    assert len(right) > 25 and sum(right) / len(right) >= 0.8, (sum(right), len(right))


@pytest.mark.parametrize("page, text", [
    ("<article><p>One sentence stands here.</p><svg/><p>Another one follows.</p></article>", "One sentence stands here.\nAnother one follows."),
    ("<article><p title='a > b'>One sentence stands here.</p><p class=\"x\">Another one follows.</p></article>", "One sentence stands here.\nAnother one follows."),
    ("<article><p>One sentence stands here.</p><div class='share-box'>Share this</div><ol class=commentlist><li><p>I liked it a lot, thank you.</p></li></ol></article>",
     "One sentence stands here."),
])
def test_details_of_markup(page, text):
    assert page_text.main_text(page, page_text.default_model()) == text


@pytest.mark.parametrize("part", ["<a ", "<div></p>", '<a b="x> ', "<a b=\"x> '", "<li", "<!-", "</div><div>"])
def test_time_grows_with_the_page(part):
    began = time.process_time()
    page_text.blocks_of(part * (1_000_000 // len(part)))
    assert time.process_time() - began < 20
