"""Invented page layouts with their main text marked, to train the extractor.

``data-main`` marks an element that belongs to the main text with all it
contains; ``data-extra`` marks a part within it that does not. ``{long}`` and
``{short}`` stand for sentences of different length.
"""

LONG = ("The committee met on Tuesday to discuss how the new bridge would change traffic in the "
        "old town, and most speakers agreed that the plan needed another year of work, because "
        "nobody had yet measured what the river does to the northern bank in spring.")
SHORT = "It rained."

LAYOUTS = [
    """<html><head><title>{short}</title></head><body><nav><ul><li><a href=/>Home</a></li><li><a
    href=/n>News</a></li></ul></nav><div class="ad">{short} {short} {short}</div><article data-main>
    <h1>{short} {short}</h1><p><b>{short}<br><p>{long}</p><p>{short}</p><p>{long} {long}</p></article>
    <footer>&copy; 2020 {short} {short}</footer></body></html>""",
    """<body><header class="site-header"><a href=/>Daily</a></header><div id="content" class="main">
    <div class="post entry-content" data-main><h2>{short}</h2><p>{long}</p><blockquote><p>{short}</p>
    </blockquote><ul><li>{short}</li><li>{long}</li></ul><p>{long}</p></div><div id="comments"
    class="comments"><h3>Comments</h3><div class="comment"><p>{long}</p></div><div class="comment"><p>
    {short}</p></div></div></div><aside class="sidebar widget"><h3>Related</h3><ul><li><a href=a>{short}
    </a></li></ul><p>{long}</p></aside><div class="footer"><p>{short}</p></div></body>""",
    """<body><div class="cookie-notice banner" role="dialog"><p>We use cookies. {long}</p><button>OK
    </button></div><div class="menu navigation"><a href=1>One</a> <a href=2>Two</a></div><main data-main>
    <article><header><h1>{short}</h1></header><section><h2>{short}</h2><p>{long}</p><p>{short}</p></section>
    <aside class="advert sponsored" data-extra><p>{long}</p></aside><section><p>{long}</p><p>{long}</p>
    </section></article></main><form class="newsletter subscribe"><p>{short}</p><label>Mail</label></form>
    <footer><p>{long}</p></footer></body>""",
    """<body><table class="layout"><tr><td class="left nav"><ul><li><a href=1>{short}</a></li><li><a
    href=2>{short}</a></li></ul></td><td class="story text body" data-main><h1>{short}</h1><p>{long}</p>
    <p>{long}</p><p>{short}</p></td><td class="right promo ads"><p>{short}</p><p>{long}</p></td></tr>
    </table><div class="copyright legal">{short}</div></body>""",
    """<body><div class="page wrapper container"><div class="breadcrumb"><a href=1>Home</a></div><section
    class="article article-body" data-main><p>{long}</p><figure><figcaption>{short}</figcaption></figure>
    <p>{short}</p><pre>{short}</pre><p>{long}</p><div class="share social" data-extra><a href=1>Share</a>
    </div></section><section class="comments discussion"><p>{long}</p><p>{short}</p></section><section
    class="related recommended"><h3>More</h3><p><a href=2>{short}</a></p></section></div></body>""",
    """<body><div class="alert notice"><p>{short} {short}</p></div><article class="post" data-main><p>
    {short}</p><p>{long}</p><h3>{short}</h3><p>{long}</p><form class="search login" data-extra><p>{short}
    </p></form></article><div class="ad banner"><p>{long}</p></div><footer><ul><li><a href=1>Imprint</a>
    </li></ul><p>&copy; {short}</p></footer></body>""",
    """<body><nav class="menu"><a href=1>A</a><a href=2>B</a></nav><article data-main><h1>{short}</h1>
    <p>{short}</p></article><aside><p>{long}</p></aside><footer>{long}</footer></body>""",
    """<body><div id="header" class="header masthead"><h1><a href=/>Site</a></h1><p>{short}</p></div><div
    class="content"><div class="text" data-main><p>{long}</p><p>{long}</p><div><p>{short}</p></div></div>
    <div class="sidebar"><div class="widget"><p>{short}</p></div></div></div><div id="footer" class="footer">
    <p>{short}</p></div></body>""",
    """<body data-main><h1>{short}</h1><p>{long}</p><p>{short}</p><p>{long}</p></body>""",
    """<body data-main><p>{short}</p></body>""",
    """<body data-main><p>{long}</p></body>""",
    """<body data-main>{short}<p>{long}</p></body>""",
    """<body data-main><p>{short}</p><p>{short}</p></body>""",
    """<body data-main>{long}</body>""",
    """<html><body data-main><h2>{short}</h2><div><p>{long}</p><p>{long}</p></div><p>{short}</p></body></html>""",
]


def pages() -> list[str]:
    return [layout.format(long=LONG, short=SHORT) for layout in LAYOUTS]
