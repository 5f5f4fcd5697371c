from __future__ import annotations

import html
import itertools
import re
from collections import Counter, defaultdict
from html.parser import HTMLParser
from xml.etree import ElementTree

from tests.brute_force.common import (
    clean_text,
    get_nested,
    parse_iso_date,
    parse_json,
    scalar_text,
    trim,
)
from tests.brute_force.files import find_landed_files
from tests.brute_force.formats import unzip
from tests.support import read_rows

NOTICES_SECTION = "avisos editais e termos de contratos"
WATCHED_SECTIONS = [
    "atos do prefeito/decretos n",
    "controladoria-geral/comissão",
    "tribunal de contas/outros",
    f"{NOTICES_SECTION}/secretaria de saúde/avisos",
    *(
        path
        for agency in (
            "secretaria de saúde",
            "controladoria-geral",
            "tribunal de contas",
        )
        for path in (
            f"{agency}/resoluções/resolução n",
            f"{NOTICES_SECTION}/{agency}/outros",
        )
    ),
]
HEADER_PREFIXES = (
    *(
        "ato da",
        "ato do",
        "atos da",
        "atos do",
        "subsecretaria",
        "superintendência",
        "administração setorial",
    ),
    *(
        "subcontroladoria de",
        "coordenadoria técnica",
        "secretária",
        "secretário",
        "controlador",
    ),
)


class Node:
    """An HTML element in a fully parsed DOM tree."""

    def __init__(self, tag, attributes=(), parent=None):
        self.tag = tag
        self.attributes = dict(attributes)
        self.parent = parent
        self.content = []

    def __getitem__(self, name):
        return self.attributes.get(name) or ""

    @property
    def text(self):
        return "".join(
            child if isinstance(child, str) else child.text for child in self.content
        )

    def is_a(self, tag=None, css_class=None):
        return tag in (None, self.tag) and css_class in (None, *self["class"].split())

    def children(self, *selector):
        return [
            child
            for child in self.content
            if isinstance(child, Node) and child.is_a(*selector)
        ]

    def below(self, *selector):
        return [
            node
            for child in self.children()
            for node in (child, *child.below())
            if node.is_a(*selector)
        ]

    def above(self, *selector):
        return (
            [
                node
                for node in (self.parent, *self.parent.above())
                if node.is_a(*selector)
            ]
            if self.parent
            else []
        )


class TreeBuilder(HTMLParser):
    def __init__(self, markup):
        super().__init__()
        self.root = self.here = Node("")
        self.feed(markup or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in ("p", "table"):
            self.handle_endtag("p")
        node = Node(tag, attrs, self.here)
        self.here.content.append(node)
        if tag not in ("br", "hr", "img", "meta"):
            self.here = node

    def handle_endtag(self, tag):
        if matching_nodes := [
            node for node in (self.here, *self.here.above()) if node.tag == tag
        ]:
            self.here = matching_nodes[0].parent

    def handle_data(self, data):
        if self.here.tag != "script":
            self.here.content.append(data)


def first(nodes):
    return next(iter(nodes), Node(None))


def fetched(data_dir, kind):
    """Return the latest fetch per page key for ``kind``, omitting pages whose latest status is not 200."""
    attempts = sorted(
        read_rows(data_dir, "portal_pages"),
        key=lambda page: (page["fetched_at"], page["fetch_id"]),
    )
    latest_by_key = {
        page["page_key"]: page for page in attempts if page["page_kind"] == kind
    }
    return {
        k: page | {"tree": TreeBuilder(page["body"]).root}
        for k, page in latest_by_key.items()
        if page["status_code"] == 200
    }


def _is_html(page):
    return (page["content_type"] or "").lower().startswith("text/html")


def _group_by(rows, *names):
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[name] for name in names), []).append(row)
    return groups


def gazette_index_articles(data_dir):
    articles = set()
    for edition, page in fetched(data_dir, "index").items():
        for link in first(
            node for node in page["tree"].below() if node["id"] == "tree"
        ).below("a"):
            labels = (
                item.children("span", "folder") for item in reversed(link.above("li"))
            )
            folders = [trim(label[0].text) for label in labels if label]
            names = [name.lower() for name in folders]
            ids = trim(link["identificador"]), trim(link["data-materia-id"])
            if re.search("[0-9]", "".join(ids)) and any(
                names[: section.count("/") + 1] == section.split("/")
                for section in WATCHED_SECTIONS
            ):
                articles.add(
                    (edition, ids[0] or ids[1], "/".join(folders), trim(link.text))
                )
    return [
        dict(zip(("do_id", "materia_id", "secao", "titulo"), row)) for row in articles
    ]


def gazette_paragraphs(data_dir):
    for article_id, page in fetched(data_dir, "article").items():
        nodes = [
            node
            for node in page["tree"].below()
            if node.tag in ("p", "table") and not node.above("table")
        ]
        for position, node in enumerate(nodes if _is_html(page) else ()):
            content = re.sub("[\n\xa0\u202f]", " ", trim(node.text).replace("\r", ""))
            centred = node["align"] == "center" or "text-align:center" in "".join(
                node["style"].split()
            )
            overrides = (
                {"content": content, "centred": centred} if node.tag == "p" else {}
            )
            yield {
                "materia_id": article_id,
                "position": position,
                "content": "[tabela]",
                "centred": False,
            } | overrides


def _is_boilerplate(text, header):
    text = text.lower()
    if header and (
        text == "tribunal de contas de marilume" or text.startswith(HEADER_PREFIXES)
    ):
        return True
    return (
        re.match(r"marilume, \d+ de", text)
        or not header
        and text.removesuffix(":") in ("decreta", "resolve")
    )


def gazette_sections(data_dir):
    for (article_id,), paragraphs in _group_by(
        gazette_paragraphs(data_dir), "materia_id"
    ).items():
        filtered_rows = [
            row for row in paragraphs if not re.fullmatch(r"[.\s]+", row["content"])
        ]
        texts = [row["content"] for row in filtered_rows]
        paragraph_types = "".join(
            " " if not row["content"] else "H" if row["centred"] else "b"
            for row in filtered_rows
        )
        for section_index, match in enumerate(
            re.finditer("(H[H ]*)(b[b ]*)", re.sub("^( *)b", r"\1H", paragraph_types))
        ):
            headers = [
                text
                for text in texts[slice(*match.span(1))]
                if text and not _is_boilerplate(text, True)
            ]
            blocks = [
                list(block)
                for has_text, block in itertools.groupby(
                    texts[slice(*match.span(2))], bool
                )
                if has_text
            ]
            for block_index, lines in enumerate(blocks):
                for content_index, text in enumerate(
                    text for text in lines if not _is_boilerplate(text, False)
                ):
                    indices = {
                        "secao_indice": section_index,
                        "bloco_indice": block_index,
                        "conteudo_indice": content_index,
                    }
                    yield {
                        "materia_id": article_id,
                        **indices,
                        "cabecalho": "\n".join(headers),
                        "conteudo": text,
                    }


def _iter_daily_extractions(data_dir):
    editions_by_day = {}
    for page in read_rows(data_dir, "portal_pages"):
        if page["page_kind"] == "editions" and (
            day := parse_iso_date(page["page_key"])
        ):
            buckets = (
                get_nested(
                    parse_json(page["body"]), "aggregations", "Edicoes", "buckets"
                )
                or ()
            )
            edition_ids = {
                scalar_text(get_nested(bucket, "key"))
                for bucket in buckets
                if page["status_code"] == 200
            } - {None}
            editions_by_day[day] = editions_by_day.get(day, set()) | edition_ids
    index_rows = gazette_index_articles(data_dir)
    index_pages = fetched(data_dir, "index")
    article_pages = fetched(data_dir, "article")
    for day, edition_ids in editions_by_day.items():
        rows = [row for row in index_rows if row["do_id"] in edition_ids]
        article_ids = {row["materia_id"] for row in rows}
        outcome = {
            "do_data": day,
            "editions": len(edition_ids),
            "failed_indexes": len(edition_ids - set(index_pages)),
            "articles": len(article_ids),
            "failed_articles": len(article_ids - set(article_pages)),
            "skipped_articles": sum(
                not _is_html(article_pages[article_id])
                for article_id in article_ids & set(article_pages)
            ),
            "success": bool(edition_ids)
            and edition_ids <= set(index_pages)
            and article_ids <= set(article_pages),
        }
        yield outcome, rows


def gazette_day_outcomes(data_dir):
    return [outcome for outcome, _ in _iter_daily_extractions(data_dir)]


def city_gazette_load(data_dir):
    sections_by_article = _group_by(gazette_sections(data_dir), "materia_id")
    for outcome, rows in _iter_daily_extractions(data_dir):
        for row in rows if outcome["success"] else ():
            yield from (
                {"do_data": outcome["do_data"]} | row | section
                for section in sections_by_article.get((row["materia_id"],), ())
            )


def federal_gazette_load(data_dir):
    attributes = "id idOficio pubDate artCategory pdfPage numberPage editionNumber pubName".split()
    columns = "id act_id published_at agency url number_page edition section".split()
    for path, payload in find_landed_files(
        data_dir, r"federal/[^/]+/\d{4}-\d\d-\d\d-DO[123]\.zip"
    ):
        for member, content in unzip(payload) or ():
            try:
                root = ElementTree.fromstring(
                    content if member.endswith(".xml") else b""
                )
                values = [
                    next(root.iter("article")).attrib[name] for name in attributes
                ]
                body = TreeBuilder("".join(next(root.iter("Texto")).itertext())).root
            except (ElementTree.ParseError, StopIteration, KeyError):
                continue
            yield dict(zip(columns, values)) | {
                "file_path": path,
                "member_name": member,
                "title": " ".join(
                    "".join(node.itertext()) for node in root.iter("Identifica")
                ),
                "act_text": "\n".join(node.text for node in body.below("p")),
                "text_title": " ".join(
                    node.text for node in body.below(None, "identifica")
                ),
                "signatures": "/".join(
                    node.text for node in body.below(None, "assina")
                ),
                "roles": " / ".join(node.text for node in body.below(None, "cargo")),
            }


def federal_day_outcomes(data_dir):
    act_counts = Counter(act["file_path"] for act in federal_gazette_load(data_dir))
    counts_by_day = defaultdict(Counter)
    for path, payload, day in find_landed_files(
        data_dir, r"federal/[^/]+/(\d{4}-\d\d-\d\d)-DO[123]\.zip"
    ):
        members = unzip(payload)
        bad_acts = (
            sum(name.endswith(".xml") for name, _ in members or ()) - act_counts[path]
        )
        counts_by_day[parse_iso_date(day)].update(
            archives=1,
            bad_archives=int(members is None),
            acts=act_counts[path],
            bad_acts=bad_acts,
        )
    return [
        {"day": day, **counts, "success": counts["acts"] > 0}
        for day, counts in counts_by_day.items()
        if day
    ]


def _table_rows(tree, heading):
    title = first(
        node for node in tree.below("h5") if trim(node.text).lower().startswith(heading)
    )
    title_row = first(title.above("div", "row"))
    siblings = (
        title_row.parent.children("div", "row") if title_row.parent else [title_row]
    )
    table = first(first(siblings[siblings.index(title_row) + 1 :]).below("table"))
    rows = [
        tr
        for container in (table, *table.children("tbody"))
        for tr in container.children("tr")
    ]
    return [[clean_text(cell.text) for cell in tr.children()] for tr in rows]


def _extract_parties(tree):
    rows = [
        (row[0].lower(), row[1]) for row in _table_rows(tree, "partes") if len(row) > 1
    ]
    names = {
        "partes": [name for role, name in rows if role == "parte"],
        "procuradores": [
            name for role, name in rows if role.startswith(("advogado", "procurador"))
        ],
    }
    return {
        column: ";".join(values) if values else None for column, values in names.items()
    }


def court_case_parties(data_dir):
    for kind in ("case", "case_detail"):
        for key, page in fetched(data_dir, kind).items():
            yield {"page_kind": kind, "page_key": key} | _extract_parties(page["tree"])


def _resolve_case_pages(data_dir):
    detail_pages = fetched(data_dir, "case_detail")
    document_pages = fetched(data_dir, "case_files")
    for case_id, page in fetched(data_dir, "case").items():
        tree, source_url = page["tree"], page["url"]
        if (
            is_search_page := trim(first(tree.below("title")).text)
            .lower()
            .endswith("resultado de pesquisa a processos")
        ):
            source_url = first(
                link
                for link in tree.below("a")
                if link["href"].startswith("/processo/Ficha?Ctid=")
            )["href"]
        ctid = "".join(
            itertools.takewhile(str.isdigit, source_url.lower().partition("ctid=")[2])
        )
        page = detail_pages.get(ctid) if is_search_page else page
        if ctid and page and ctid in document_pages:
            restricted = (
                "interesse pessoal"
                in first(
                    document_pages[ctid]["tree"].below("div", "alert-warning")
                ).text
            )
            url = f"https://tribunal.example/{'processo/Ficha' if restricted else 'pecas'}?ctid={ctid}"
            link = {
                "processo_id": case_id,
                "ctid": ctid,
                "case_fetch_id": page["fetch_id"],
                "restricted": restricted,
            }
            yield link | {"voto_conselheiro": url}, page["tree"]


def court_case_links(data_dir):
    return [link for link, _ in _resolve_case_pages(data_dir)]


def court_cases_load(data_dir):
    columns = "objeto detalhes valor autuacao_data entrada_data".split()
    labels = "Objeto Detalhamento_ObjetoDetalhado IdentificacaoInstrumento_ValorComMoeda Autuacao Entrada".split()
    for link, tree in _resolve_case_pages(data_dir):
        decision = next(iter(_table_rows(tree, "decisões do processo")), ())
        if len(decision) > 1:
            case = {
                name: link[name] for name in ("processo_id", "voto_conselheiro")
            } | _extract_parties(tree)
            for column, name in zip(columns, labels):
                label = first(
                    node
                    for node in tree.below("label")
                    if node["for"] == f"Processo_{name}"
                )
                value_nodes = first(label.above()).below("p")
                case[column] = clean_text(value_nodes[0].text) if value_nodes else None
            yield case | {"decisao_data": decision[0], "decisao_texto": decision[1]}


def _build_failed_gazette_lookup(data_dir):
    """Return a function that lists the gazette families whose extraction failed or has no status for a given day."""
    ledger = read_rows(data_dir, "status_ledger")
    ledger.sort(
        key=lambda row: (
            row["updated_at"],
            [None, True, False].index(row["extracao_sucesso"]),
        )
    )
    latest_status = {
        (row["data_publicacao"], row["tipo_diario"]): row["extracao_sucesso"]
        for row in ledger
    }

    def get_statuses(day, family):
        return {
            success
            for (published_on, kind), success in latest_status.items()
            if published_on == day and trim(kind).lower().startswith(family)
        } - {None}

    return lambda day: [
        family for family in ("dou", "dorj") if get_statuses(day, family) != {True}
    ]


def digest_entries_filter(data_dir):
    get_failed_families = _build_failed_gazette_lookup(data_dir)
    source_prefixes = {
        "dou": "Diário Oficial da União",
        "dorj": "Diário Oficial do Município",
    }
    for entry in read_rows(data_dir, "digest_entries"):
        day, source = (
            entry["data_publicacao"],
            trim(entry["fonte"]) or "Não categorizado",
        )
        content = trim(
            html.escape(entry["content_email"] or "", quote=False).replace(
                "[tabela]", ""
            )
        )
        if (
            content in ("", "Anexo")
            or content[0] in "•·"
            or any(
                source.startswith(source_prefixes[family])
                for family in get_failed_families(day)
            )
        ):
            continue
        path = (trim(entry["pasta"]) or "").removeprefix(f"{NOTICES_SECTION.upper()}/")
        path = (
            path.removesuffix("/RESOLUÇÕES/RESOLUÇÃO N")
            .removesuffix("/DECRETOS N")
            .removesuffix("/OUTROS")
        )
        heading = re.sub(r"\bD(?=[aeo]\b)", "d", path.split("/")[-1].title()) or source
        yield {
            "entry_id": entry["entry_id"],
            "data_publicacao": day,
            "heading": heading,
            "content": content,
        }


def _gazette_link(entry):
    return (
        f'<br/><a href="{trim(entry["link"])}">Abrir no D.O.</a>'
        if trim(entry["link"])
        else ""
    )


def digest_case_votes(data_dir):
    cases_by_id = {case["processo_id"]: case for case in court_cases_load(data_dir)}
    for entry in read_rows(data_dir, "digest_entries"):
        match = re.search("([0-9]+)(/[0-9]+/[0-9]{4})", entry["voto"] or "")
        case_id = match and match[1].zfill(3) + match[2]
        outcome = "no_case"
        link = _gazette_link(entry)
        if case := cases_by_id.get(case_id):
            outcome = "undated"
            link = f'<br/><a href="{case["voto_conselheiro"]}">Abrir voto</a>'
            if case["decisao_data"]:
                outcome = "dated"
                link = f"{link} ({case['decisao_data']})"
        elif case_id:
            outcome = "missing"
            link = link + "<br/><small>Não foi possível obter o voto</small>"
        yield {
            "entry_id": entry["entry_id"],
            "processo_id": case_id,
            "outcome": outcome,
            "link_html": link,
        }


def _format_html(text):
    text = trim("\n".join(filter(None, text.replace("\r", "").split("\n"))))
    if (link_offset := text.rfind("<br/><a href=")) > 500:
        text = f"{text[:500]}...{text[link_offset:]}"
    bold_prefix_rules = {
        r"([^\n]+)\s+nos\s+termos\s+do\s+voto\s+do\s+Relator": " nos termos do voto do Relator",
        r"([^<a-z\n][^a-z\n]+[^a-z\s-])[^\S\n]*-?[^\S\n]*Processo\b": " - Processo",
        r"(?i)[*.]*((DECRETO|RESOLUÇÃO|ATA|PORTARIA)\b[^\n]+\bDE\s+2[0-9]{3})\b": "",
    }
    for pattern, suffix in bold_prefix_rules.items():
        if match := re.match(pattern, text):
            text = f"<b>{match[1]}</b>{suffix}{text[match.end() :]}"
    return re.sub("(<br/>)+", "<br/>", text.replace("\n", "<br/>"))


def digest_excerpts(data_dir):
    entries = [
        entry
        for entry in read_rows(data_dir, "digest_entries")
        if entry["content_email"] is not None
    ]
    return [
        {
            "entry_id": e["entry_id"],
            "excerpt": _format_html(e["content_email"] + _gazette_link(e)),
        }
        for e in entries
    ]


def gazette_digest(data_dir):
    get_failed_families = _build_failed_gazette_lookup(data_dir)
    links = {row["entry_id"]: row["link_html"] for row in digest_case_votes(data_dir)}
    entries = sorted(
        read_rows(data_dir, "digest_entries"), key=lambda entry: entry["entry_id"]
    )
    edition_by_day = {
        entry["data_publicacao"]: entry["edicao"]
        for entry in entries
        if entry["edicao"]
    }
    for (day, heading), rows in _group_by(
        digest_entries_filter(data_dir), "data_publicacao", "heading"
    ).items():
        html_by_id = {
            row["entry_id"]: row["content"] + links[row["entry_id"]]
            for row in rows
            if len(get_failed_families(day)) < 2
        }
        for position, entry_id in enumerate(
            sorted(html_by_id, key=lambda key: (html_by_id[key].lower(), key)), 1
        ):
            yield {
                "entry_id": entry_id,
                "data_publicacao": day,
                "edition": edition_by_day.get(day, 0),
                "heading": heading,
                "position": position,
                "heading_entries": len(html_by_id),
                "item_html": _format_html(html_by_id[entry_id]),
                "failed_family": next(iter(get_failed_families(day)), None),
            }


JOBS = (
    gazette_index_articles,
    gazette_paragraphs,
    gazette_sections,
    gazette_day_outcomes,
    city_gazette_load,
    federal_day_outcomes,
    federal_gazette_load,
    court_case_parties,
    court_case_links,
    court_cases_load,
    digest_entries_filter,
    digest_case_votes,
    digest_excerpts,
    gazette_digest,
)
