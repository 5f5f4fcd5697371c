"""Synthetic portal pages for tests, with deliberately malformed markup."""

from __future__ import annotations

import json

from tests.builders import page


def _editions_page(publication_date, *edition_ids, **overrides):
    return page(
        "editions",
        publication_date,
        json.dumps(
            {
                "aggregations": {
                    "Edicoes": {"buckets": [{"key": i} for i in edition_ids]}
                }
            }
        ),
        **overrides,
    )


def _folder_html(path, *links):
    name, _, subpath = path.partition(">")
    inner_html = (
        _folder_html(subpath, *links)
        if subpath
        else "".join(f"<li><span class=file>{link}</span></li>" for link in links)
    )
    return f'<li><div></div><SPAN class="open folder"> {name} </SPAN><ul>{inner_html}</ul></li>'


def _index_page(edition, *folders):
    return page(
        "index",
        edition,
        f'<a identificador="1">Capa</a><ul id="tree">{"".join(folders)}</ul>',
    )


def _section_html(heading, *rows):
    rows_html = "".join(
        f"<tr>{''.join(f'<td>{cell}</td>' for cell in row)}</tr>" for row in rows
    )
    table_html = f"<table><thead><tr><th>Parte</th><th>Nome</th></tr></thead><tbody>{rows_html}</tbody></table>"
    return f'<div class="row"><div class="col"><h5> {heading}</h5></div></div><hr><div class="a row">{table_html}</div>'


def _case_page(case_number, ctid, body):
    return page(
        "case",
        case_number,
        body,
        url=f"https://tribunal.example/ficha?x=1&CtId={ctid}&ctid=0",
    )


DECREES_PATH = "ATOS DO PREFEITO>Decretos N"
ARTICLE_HTML = """<html><head><title>t</title><script>var a = "<p>no</p>";</script></head><body>
<p>&nbsp;</p><p>ATO DO PREFEITO</p><p></p><P ALIGN=center>DECRETO N&ordm; 1 DE 2026<p>DECRETA:</p>
<!-- <p>comment</p> --><p> </p><p>. . .</p><div><p>Art.\r\n1&#8239;<b>saúde<br>pública</div>outside
<p>...<p>Art. 2, processo 40/1/2019 de 01/02/2026<script>x</script></p>
<p style="margin:0; text-align :\ncenter">ANEXO
<table><tr><td><p align="center">in<table><tr><td>deep</td></tr></table></td></tr></table>
<p align="CENTER">Marilume, 3 de maio</p><p></p><p>resolve já</p>
<p align="center">SECRETÁRIA DE SAÚDE</p><p>Último</p><p align="center">ASSINATURA</p></body></html>"""

SEARCH_RESULT_HTML = """<title> Portal - RESULTADO DE PESQUISA A PROCESSOS </title>
<a href="/ajuda?ctid=1">?</a><a>-</a><a href="/processo/Ficha?Ctid={}">ver</a>
<a href="/processo/Ficha?Ctid=1">mais</a>"""
CASE_FIELDS_HTML = """<div><p>antes</p><label for="Processo_Objeto">o</label><p>depois</p></div>
<div><label for="Processo_Autuacao">a</label></div>
<div><label for="Processo_Entrada">e</label><span><p> 01/02/2024\u200e </p></span></div>"""
PARTIES_HTML = _section_html(
    "Partes e representantes",
    ["PARTE\n", "Ana &amp; <b>Cia</b>"],
    ["Parte interessada", "Não"],
    ["só o papel"],
    ["Procuradora", "Bia"],
    ["parte", ""],
    ["Advogado(a)", "Bia", "extra"],
)

PORTAL_PAGES = [
    _editions_page("2026-02-02", 7, "7", None),
    _editions_page("2026-02-02", 8),
    _editions_page("2026-02-02", 99, status_code=500),
    _editions_page("2026-02-03", 7, 9),
    _editions_page("2026-02-04", 10),
    _editions_page("2026-02-05"),
    page("editions", "2026-02-06", '{"aggregations": '),
    _editions_page("2026-02-30", 7),
    _index_page(
        "7",
        _folder_html(
            DECREES_PATH,
            *['<a identificador=" 100"> Um &amp; <i>só</i> </a>'] * 2,
            '<a identificador="capa">x</a>',
        ),
        _folder_html(
            "TRIBUNAL DE CONTAS>OUTROS>ERRATAS",
            '<A identificador="" data-materia-id="100">Um</A>',
        ),
        _folder_html(
            "TRIBUNAL DE CONTAS>OUTROS",
            '<a data-materia-id="101">PDF</a>',
            '<a data-materia-id="102">Vazia</a>',
        ),
        _folder_html(
            "TRIBUNAL DE CONTAS/OUTROS", '<a identificador="900">one name, not two</a>'
        ),
        _folder_html(
            "TRIBUNAL DE CONTAS>OUTROS MAIS", '<a identificador="901">longer name</a>'
        ),
        _folder_html(
            "OBRAS>TRIBUNAL DE CONTAS>OUTROS",
            '<a identificador="902">not from the top</a>',
        ),
    ),
    page("index", "8", None),
    _index_page("9", _folder_html(DECREES_PATH, '<a identificador="103">Falhou</a>')),
    _index_page("10", _folder_html(DECREES_PATH, '<a identificador="100">Um</a>')),
    page("index", "10", None, status_code=None),
    page("article", "100", None, status_code=503),
    page("article", "100", ARTICLE_HTML, content_type="Text/HTML; charset=UTF-8"),
    page("article", "101", "<p>not read</p>", content_type=None),
    page("article", "102", None),
    page("article", "103", "<p>a</p><p>b</p>"),
    page("article", "103", "<p>gone</p>", status_code=404),
    _case_page(
        "040/1/2019",
        51,
        CASE_FIELDS_HTML
        + _section_html(
            "DECISÕES DO PROCESSO (pleno)", ["02/08/2025", "Arquivar"], "ab"
        )
        + PARTIES_HTML,
    ),
    page(
        "case_files",
        "51",
        '<div class="alert alert-warning">Por <b>interesse</b> pessoal</div>',
    ),
    page("case", "1234/2/2020", SEARCH_RESULT_HTML.format(52)),
    page("case_detail", "52", _section_html("Decisões do processo", [" ", "Sem data"])),
    page(
        "case_files",
        "52",
        '<div class="alert-warning">Lento</div><div class="alert-warning">interesse pessoal</div>',
    ),
    _case_page(
        "005/5/2022",
        53,
        _section_html("Decisões do processo", ["só a data"], "ab")
        + '<div class="row"><h5>Partes</h5></div>',
    ),
    page("case_files", "53", None),
    _case_page("006/6/2022", 54, _section_html("Decisões do processo", "ab")),
    page("case", "007/7/2022", SEARCH_RESULT_HTML.format(55)),
    _case_page("008/8/2022", "", PARTIES_HTML),
    page("case", "009/9/2021", None, status_code=500),
]
