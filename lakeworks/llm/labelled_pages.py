"""Small made-up web pages to teach the main-text model.

``data-main`` marks the elements whose text is the article; ``data-other`` marks
what inside of them is not.
"""

PAGES = [
    """<html><head><title>Rain over the hills</title></head><body><nav><ul><li><a href=a>Home</a></li><li><a href=b>News</a></li></ul></nav>
    <div class="ad">Buy new boots today, only here.</div><article data-main><h1>Rain over the hills</h1><p>The rain came early this year, and the
    farmers were glad of it.</p><p>Short.</p><p>By noon the river had risen by a metre, the mayor said.</p></article>
    <footer>&copy; 2020 Hill News. All rights reserved.</footer></body></html>""",
    """<html><head><title>Bread</title></head><body><header><div class="logo">Kitchen Notes</div><div class="menu"><a href=a>Recipes</a> <a href=b>About</a></div></header>
    <main data-main><h1>Bread at home</h1><p>Flour, water, salt and time are all that it takes.</p><ul><li>500 g of flour</li><li>10 g of salt</li></ul>
    <p>Leave the dough alone for a night.</p><aside data-other><p>More recipes for you</p></aside></main>
    <section id="comments"><h3>Comments</h3><div class="comment"><p>I tried this and it was very good, thank you for it.</p></div></section>
    <footer><p>Contact us by mail.</p></footer></body></html>""",
    """<html><head><title>Chess</title></head><body><div id="cookie-notice">We use cookies to make this site better. <a href=x>Accept</a></div>
    <div id="sidebar"><h3>Popular</h3><ul><li><a href=a>Ten openings</a></li><li><a href=b>Endgames</a></li></ul></div>
    <div id="content" data-main><h2>A long endgame</h2><p>After forty moves neither side had lost a rook.</p><blockquote>It was the longest game of my life.</blockquote>
    <table><tr><td>White</td><td>41</td></tr></table><p>They agreed on a draw at midnight.</p></div>
    <form><label>Your mail</label><button>Subscribe</button></form><div class="footer">Terms and privacy</div></body></html>""",
    """<html><head><title>Trains</title></head><body><nav><a href=a>Start</a><a href=b>Trains</a></nav><article data-main><header><h1>Night trains return</h1></header>
    <p>Four lines open in the spring.</p><div class="ad" data-other>Cheap tickets for everyone who books now.</div><p>The first leaves on a Monday, says the operator of the line.</p>
    <form data-other><label>Search</label></form><section class="comments" data-other><p>At last, I have waited for years to see this happen again.</p></section></article>
    <aside class="related"><p>Read also: buses of the north and their long history.</p></aside><footer>Imprint &middot; The railway paper, which appears every week.</footer></body></html>""",
    """<html><head><title>Sea</title></head><body><div class="nav">Home | Sea | Land</div><div class="post entry" data-main><h1>The sea in winter</h1>
    <div>Nobody swims here in January, apart from the seals.</div><div>The ferry runs twice a day.</div></div>
    <div class="sidebar"><p>About the author: she has lived on the island for twenty years.</p></div><div class="advert banner">Holiday flats from 40 a night.</div>
    <div class="newsletter"><p>Get our letter every Friday morning, free of charge.</p></div></body></html>""",
    """<html><head><title>Note</title></head><body><nav><ul><li><a href=a>one</a></li><li><a href=b>two</a></li></ul></nav><article data-main><h1>Note</h1><p>Closed on Monday.</p></article>
    <div class="notice">This site needs scripts to be switched on in your browser.</div><footer>&copy; Note. And a long closing line, with stops and commas, as footers have. It goes on.</footer></body></html>""",
    """<html><head><title>Plain</title></head><body data-main><p>This page has no frame at all, only its text, which runs over a line or two.</p><p>A second paragraph follows it.</p></body></html>""",
    """<html><body><div><div><a href=a>Start</a> <a href=b>Sport</a></div><div data-main><div>The bakery on the corner closes after forty years of work.</div>
    <div>Its owner wants to rest and to travel.</div><div>A café will move in, and it will keep the old oven.</div></div><div>&copy; 2019 Corner Paper</div></div></body></html>""",
    """<html><body><div><div><a href=a>Home</a></div><div><a href=b>Towns</a></div></div><div data-main><div>Three storks have come back to the tower.</div><div>They were last seen in spring.</div>
    </div><div>Copyright Tower Times</div></body></html>""",
    """<html><body><div class="wrapper"><ul class="breadcrumbs"><li><a href=a>Home</a></li></ul><div class="story" data-main><h1>Snow on the pass</h1><p>The pass was closed on Tuesday morning.</p>
    <div class="social share" data-other>Share this story</div><p>It opens again when the wind drops.</p><div class="related" data-other><p>Read more about the weather of the week.</p></div>
    <ol class="commentlist" data-other><li><p>We were stuck there for six hours, and nobody told us why.</p></li><li><p>Same here.</p></li></ol></div></div></body></html>""",
    """<html><body><main><article data-main><h1>Old maps</h1><p>The archive shows forty maps of the coast.</p><div class="sharing buttons" data-other>Share on all networks</div>
    <ul><li>Open daily</li></ul><p>Entry is free.</p><div id="comments" data-other><h3>Two comments</h3><div class="comment-body"><p>The maps of the harbour are the best ones.</p></div></div></article></main></body></html>""",
]

# Usual elements and class names of articles, and of what stands around and inside them.
ARTICLES = [("section", "article-body"), ("div", "post-body"), ("section", "entry-content"), ("div", "text"), ("main", "page-content"), ("td", "body"),
            ("div", "single-post"), ("section", "blog-entry"), ("article", "hentry"), ("div", "field-item")]
AROUND = [("div", "top-bar menu"), ("section", "sidebar widget"), ("div", "header-inner"), ("div", "pagination pager"), ("section", "promo ads"),
          ("div", "gdpr cookie-consent"), ("div", "breadcrumb"), ("section", "footer-links"), ("div", "login-box"), ("div", "alert notice")]
INSIDE = [("div", "share-buttons"), ("section", "comments"), ("ul", "tags"), ("div", "related-posts"), ("div", "sponsored advert"),
          ("div", "author-bio"), ("ol", "comment-list"), ("div", "newsletter-signup"), ("div", "social-icons"), ("section", "respond reply")]


def _layout(i: int) -> str:
    (tag, name), (a, around), (b, inside), (c, last) = ARTICLES[i], AROUND[i], INSIDE[i], AROUND[i - 3]
    return (f"<html><head><title>Page {i}</title></head><body><{a} class='{around}'><p>Words that stand on every page.</p><a href=x>More</a></{a}>"
            f"<{tag} class='{name}' data-main><h2>The story of number {i}</h2><p>It began on a cold morning in the old town.</p><table><tr><th>Year</th><td>{1900 + i}</td></tr></table>"
            f"<{b} class='{inside}' data-other><p>This was nice to read, and there is more of it.</p></{b}><p>Nobody knows how it ended.</p></{tag}>"
            f"<{c} class='{last}'><p>Write to us, or come by on weekdays.</p></{c}></body></html>")


PAGES += [_layout(i) for i in range(len(ARTICLES))]
