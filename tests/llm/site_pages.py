"""Synthetic pages in common site layouts, held out for evaluating the extractor. It is never tuned on them.

Placeholders: ``[a]`` is an article paragraph and ``[t]`` a short article line; ``[x]`` and ``[s]`` are boilerplate.
"""

from __future__ import annotations

import itertools
import re

from tests.llm.builders import prose

NAV_LINKS_HTML = (
    "<ul><li><a href=/>[s]</a><li><a href=/>[s]</a><li><a href=/>[s]</a></ul>"
)
SITE_TEMPLATES = [
    f"""<div id=page><header id=masthead><p class=site-title><a href=/>[s]</a><nav>{NAV_LINKS_HTML}</nav></header>
    <div id=primary class=content-area><main><article><header class=entry-header><h1>[t]</h1></header>
    <div class=entry-content><p>[a]<p>[a]<h2>[t]</h2><p>[a]<div class=sharedaddy><h3>[s]</h3>{NAV_LINKS_HTML}</div></div>
    <footer class=entry-footer>[s]</footer></article><div id=comments class=comments-area><h2>[s]</h2>
    <ol><li><article class=comment-body><p>[x]</article></ol></div></main></div>
    <div id=secondary class=widget-area><section class='widget widget_text'><h2>[s]</h2><p>[x]</section></div></div>""",
    f"""<div class=topnav>{NAV_LINKS_HTML}</div><div class=sphinxsidebar>{NAV_LINKS_HTML}</div><div class=body role=main>
    <section id=user-login><h1>[t]</h1><p>[a]<section id=error-responses><h2>[t]</h2><p>[a]<pre>[t]</pre></section>
    <section id=cookies><h2>[t]</h2><p>[a]<ul><li>[t]<li>[t]</ul></section></section></div>
    <div class=footer>[s]</div>""",
    f"""<div id=onetrust-banner><p>[x]</div><header>{NAV_LINKS_HTML}</header><main><div class=grid><div class=col-8>
    <h1 class=headline>[t]</h1><div class=story__body><p>[a]<div class='dfp ad--inline'>[s]</div><p>[a]
    <blockquote>[a]</blockquote><aside><h4>[s]</h4>{NAV_LINKS_HTML}</aside><p>[a]</div></div>
    <div class='col-4 right-rail'><h3>[s]</h3>{NAV_LINKS_HTML}</div></div></main><footer><p>[x]</footer>""",
    f"""<table><tr><td colspan=2><b>[s]</b><tr><td width=150>{NAV_LINKS_HTML}<td><h2>[t]</h2><p>[a]<p>[a]<p>[a]
    <tr><td colspan=2><small>[s]</small></table>""",
    f"""<div class=css-1a><div class=css-2b>{NAV_LINKS_HTML}</div>
    <div class=css-3c><h1>[t]</h1><div class=css-4d><div><p>[a]</div>
    <div><p>[a]</div><div><h2>[t]</h2></div><div><p>[a]</div></div></div><div class=css-5e>{NAV_LINKS_HTML}<p>[s]</div></div>""",
    f"""<div id=content role=main><h1>[t]</h1><div id=bodyContent><p>[a]<div id=toc><h2>[s]</h2>{NAV_LINKS_HTML}</div>
    <h2 id=Popular_culture>[t]</h2><p>[a]<table><tr><th>[t]<td>[t]</table><h2 id=Legal_status>[t]</h2><p>[a]
    <div class=navbox>{NAV_LINKS_HTML}</div></div></div><div id=panel>{NAV_LINKS_HTML}</div><div id=footer><ul><li>[x]</ul></div>""",
    f"""<nav>{NAV_LINKS_HTML}</nav><article><h1>[t]</h1><p class=lead>[a]<div class=subscriber-only><p>[a]<p>[a]<p>[a]</div>
    <div class=newsletter-signup><h3>[s]</h3><p>[x]<form><input></form></div></article>
    <section><h2>14 Comments</h2><div><b>[s]</b></div><p>[x]<div><b>[s]</b></div><p>[x]</section>""",
    f"""<div class=main-outer><div class='widget HTML'><h2>[s]</h2><div class=widget-content>[x]</div></div>
    <div class='widget Blog'><div class=post-outer><h3 class=post-title>[t]</h3><div class='post-body entry-content'>
    <div>[a]</div><div>[a]</div><div>[a]</div></div><div class=post-footer>[s]</div></div></div></div>""",
    f"""<div class=banner>[s]</div><div class=container><ol class=breadcrumb><li><a href=/>[s]</a></ol><h1>[t]</h1>
    <div class=field-body><p>[a]<h2>[t]</h2><ol><li>[a]<li>[a]</ol><div class=social-care-guidance><p>[a]</div></div>
    <div class=page-feedback><p>[s]<button>Yes</button></div></div><div class=site-footer>{NAV_LINKS_HTML}</div>""",
    """<header><h1><a href=/>[s]</a></h1></header><div class=wrap><article><h2>[t]</h2><p>[a]<p>[t]<p>[a]</article>
    <div class=author-bio><h4>[s]</h4><p>[x]</div><div class=more><h3>[s]</h3><article><a href=/>[s]</a><p>[s]</article>
    <article><a href=/>[s]</a><p>[s]</article></div></div>""",
]


def build_site_pages() -> list[tuple[str, list[str]]]:
    """Return the rendered HTML and expected article blocks for each site template."""
    seeds, pages = itertools.count(), []
    for template in SITE_TEMPLATES:
        parts = re.split(r"\[([atxs])\]", template)
        article_blocks = []
        for i in range(1, len(parts), 2):
            placeholder = parts[i]
            parts[i] = (
                f"{prose(next(seeds), 45)} end."
                if placeholder in "ax"
                else f"{prose(next(seeds), 3)} line"
            )
            article_blocks += [parts[i]] * (placeholder in "at")
        pages.append(("".join(parts), article_blocks))
    return pages
