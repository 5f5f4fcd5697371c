"""Landing zone test files. All contents and addresses are synthetic, and some files are deliberately corrupt."""

from __future__ import annotations

from tests.builders import build_dbase_file, landed, build_tar, build_zip

POSITION_HEADER = "sku;descricao;volume;peso_bruto;qtd_dispo;qtd_roma;preco_unitario;data_atualizacao;validade;dt_situacao\n"
ORDERS_HEADER = (
    "data_atualizacao;sku;valor;peso;volume;quantidade_peca;valor_total;lote\r\n"
)

FIXED_WIDTH_LAYOUT = "tabela\nversão 3\n\n  codigo J2 chave\n\nnome U6,1\r\nvisto d7\nsituação N2\nlongo J10\n".encode(
    "latin-1"
)
FIXED_WIDTH_RECORDS = b"".join(
    [
        b"\x01\x00"
        + " Zé\0 ".encode()
        + b"\x07\xea\x02\x1c\x17\x3b\x3b"
        + b" a"
        + b"\xff" * 10
        + b"\n",
        b"\xff\xff"
        + "\xa0José ".encode("latin-1")
        + b"\xea\x07\x01\x01\0\0\0"
        + b"\xff\xfe"
        + bytes(10)
        + b"\n",
        b"\0\0" + bytes(6) + b"\x07\xea\x02\x1e\0\0\0" + b"\0\0" + b"\x01" * 10 + b"\n",
        b"\0\n"
        + b"a\nb\r\nc"
        + b"\x00\x01\x01\x01\0\0\x3c"
        + "é".encode()
        + bytes(10)
        + b"\n",
        b"\0\x01" + b"      " + b"\x00\x01\x01\x01\0\0\x3b" + b"ok" + bytes(10) + b"\n",
        b"\0\x02" + b"curto " + b"\x07\xea",
    ]
)
SQL_DUMP = r"""-- INSERT INTO receita (a) VALUES (0);
SET x = 1;
INSERT INTO public.evolucao (id, texto) VALUES (1, 'a, b''c (d); e');
  insert   into `receita`(`id`,`texto`)values( NULL , 'NULL' ) ;
INSERT INTO cirurgia (id, texto)
# a comment that ends like a statement;

   VALUES (f(1, g(2, ')')), 'two
   lines')
INSERT INTO receita (a, b, c, d) VALUES ('\\n\n\t\'\x', "x""y''z\"", null, '');
INSERT INTO receita (a, b) VALUES ('\\', 'x'::text);
INSERT INTO receita (a, b) VALUES (1, );
INSERT INTO receita VALUES (1, 2);
INSERT INTO receita (a, b) VALUES (1);
INSERT INTO receita (a, b) VALUES (1, 2), (3, 4);
INSERT INTO receita (a) VALUES ('cut;
short');
INSERT INTO evolucao_tmp (a) VALUES (1);
INSERT INTO Receita (a) VALUES (1);
INSERT INTO receita (a) VALUES ('ção')""".encode()
FIXED_WIDTH_FILES = {"alta._S": FIXED_WIDTH_RECORDS, "alta._Sd": FIXED_WIDTH_LAYOUT}

DBASE_PAYLOAD = build_dbase_file(
    [("NOME", "C", 6), ("VALOR", "N", 7), ("DIA", "D", 8), ("ATIVO", "L", 1)],
    [
        [" ", ' Zé,"\0', "    007", "20260228", "t"],
        ["*", "sumiu", "1", "", "T"],
        [" ", "a\nb", "  12.50", "20260230", "n"],
        [" ", "", "   3.00", "", "?"],
        *(
            [" ", "x", number, "00000000", "Y"]
            for number in ("-.50", "100", "0.000", "1-2", "", "-0", "+10.", "000")
        ),
    ],
)

ACT_XML_TEMPLATE = (
    '<xml><article id="{}" idOficio="2" pubDate="02/02/2026" artCategory="Saúde &amp; Cia" pdfPage="u" numberPage="" '
    'editionNumber="4" pubName="DO1"><Identifica> A </Identifica><Identifica><b>B</b></Identifica>{}</article></xml>'
)
ACT_TEXT = (
    '<Texto><![CDATA[<p class="x identifica">PORTARIA 1</p><p></p><table><tr><td><p> a &amp; <b>b</b></p></td></tr>'
    '</table><p class="assina">Ana</p><span class="cargo">Chefe</span>'
    '<p class="assina">Bia<p class="assinaPr">Não]]></Texto>'
)
ACT_FILES = {
    "1.xml": ACT_XML_TEMPLATE.format(1, ACT_TEXT),
    "copia.xml": ACT_XML_TEMPLATE.format(1, ACT_TEXT),
    "2.xml": ACT_XML_TEMPLATE.format(2, "<Texto/>"),
    "sem texto.xml": ACT_XML_TEMPLATE.format(3, ""),
    "sem atributo.xml": ACT_XML_TEMPLATE.format(4, ACT_TEXT).replace(
        "pubName", "outro"
    ),
    "cortado.xml": ACT_XML_TEMPLATE.format(5, ACT_TEXT)[:-3],
    "figura.jpg": b"\xff\xd8",
}

STOCK_FILES = [
    landed(
        "stock/d1/posicao_2026-02-01.csv",
        POSITION_HEADER
        + 'NA;"a;\\"b\\"\nc\\\\";1,5;2.5;-3;0;;2026-02-01 03:00;2027-06-27 00:00:00;31/02/2026\n\n'
        ";total;x;;;;;2026-01-31;;\n007;d\\;e;1;1;1;1;9,99;logo;;01/02/2026",
    ),
    landed(
        "stock/d1/posicao_2026-01-01.csv",
        POSITION_HEADER + "1;velho;1;1;1;1;1;2026-01-01;;\n",
    ),
    landed(
        "stock/d1/posicao_2026-02-02.csv",
        POSITION_HEADER + "1;milhar;1.234,5;1;1;1;1;2026-02-02;;\n",
    ),
    landed(
        "stock/d1/posicao_2026-02-03.csv",
        POSITION_HEADER + "1;vazio;;1;1;1;1;2026-02-03;;\n",
    ),
    landed(
        "stock/d1/posicao_2026-02-04.csv",
        POSITION_HEADER + "1;ontem;1;1;1;1;1;2026-02-03;;\n",
    ),
    landed("stock/d1/posicao_2026-02-05.csv", POSITION_HEADER),
    landed("stock/d1/posicao_2026-02-06.csv", None),
    landed(
        "stock/d1/posicao_2026-02-07.csv",
        POSITION_HEADER + "1;nan;NaN;1;1;1;1;2026-02-07;;\n",
    ),
    landed(
        "stock/d 2/pedidos_2026-02-01.csv",
        ORDERS_HEADER + "2026-02-01;;;1,0;2;3;;L1\r\n" * 2,
    ),
    landed(
        "stock/d 2/recebimento_2026-02-01.csv",
        "sku;qt;data_atualizacao\n1;0,5;2026-02-01\n",
    ),
    landed("stock/d 2/outro_2026-02-31.csv", "data_atualizacao\n2026-02-31\n"),
]

TABULAR_FILES = [
    landed(
        "roster/c1/a.csv",
        'CÓD. ESCALA;Situação;SITUACAO;a b;a - b;?\n01; x;y;;;1\n01; x;y;;;1\n01; x;y;;;2\n"2\n";;;;;\n',
    ),
    landed("roster/c1/b.csv", "Vagas - 1ª vez;cód. escala\r\n3;01\r\n4\r\n"),
    landed("roster/c2/vazio.csv", ""),
    landed(
        "sheets/b 1/_Preços: 1.csv",
        '\ufeff"Preço\nMédio (R$)",2024\n007,NA\n"a;""b""\r\n", \n,\n007,NA\n',
    ),
    landed("sheets/b 1/uma coluna.csv", 'a\n""\nb\n'),
    landed("sheets/b 1/choque.csv", "Área,area \n1,2\n"),
    landed("sheets/b 1/sem nome.csv", "a,,???,a,a_1,A\n1,2,3,4,5,6\n"),
    landed("sheets/b 1/so titulo.csv", "a,b"),
    landed(
        "sheets/b 1/destinatarios.csv",
        "email,tipo,recebe_erro\n Z@x.example ,TO ,\na@x.example,to, True\nsem,to,true\nc@x.example,SKIP,true\n"
        "b@x.example,Bcc,sim\na@x.example,to,true\n",
    ),
    landed("sheets/b2/destinatarios.csv", "email,tipo,recebe_erro\n"),
    landed(
        "extracts/x1/fichas.csv",
        'nota, codigo,nome\n  a ,1\0,  "b, ""c""\nd"\n\nNA,,\n1,2\n1,2,3,4\n5"x,6,7\n',
    ),
    landed("extracts/x1/fichas.psv", "codigo|nome|nota\r\n1| a,b|\r\n\0\r\n2|b|c|\r\n"),
]

ARCHIVE_FILES = [
    landed(
        "registry/r1/CAD022024.zip",
        build_zip(
            {"a/Vínculos 01.csv": "Nome,nome,Nome\nNA,,\nNA,,\n", "x.txt": "a\n1"}
        ),
    ),
    landed(
        "registry/r1/AMB202512.zip",
        build_zip({"2024.csv": 'a\n"\\ ""é"""\n', "vazio.csv": "", "titulo.csv": "a"}),
    ),
    *(
        landed(f"registry/r2/{stem}.zip", build_zip({"t.csv": "a\n1"}))
        for stem in ("X202513", "X122000", "FINAL")
    ),
    landed("registry/r3/cortado.zip", build_zip({"t.csv": "a\n1"})[:-9]),
    landed("federal/g1/2026-02-02-DO1.zip", build_zip(ACT_FILES)),
    landed("federal/g1/2026-02-02-DO1E.zip", build_zip(ACT_FILES)),
    landed("federal/g1/2026-02-03-DO2.zip", b"not an archive"),
    landed(
        "drive/A ç/lote.ZIP",
        build_zip(
            {"d/": "", "/d/a.csv": "1", "v\\n.txt": "", "in.zip": build_zip({"x": "y"})}
        ),
    ),
    landed("drive/topo.zip", build_zip({"t.gz": "plain"}), "2026-02-10 23:59:59"),
    landed("drive/A ç/fuga.zip", build_zip({"ok.txt": "1", "..\\fora.txt": "2"})),
    landed("drive/A ç/so pasta.zip", build_zip({"d/": ""})),
    landed("drive/A ç/cortado.zip", build_zip({"a": "1"})[:20]),
    landed("drive/A ç/nota 100%", b"\0\xff", "2026-02-01 00:00"),
    landed("drive/A ç/listado.txt", None),
    landed("drive/A ç/antigo 2026-13-01 2026-01-02.csv", "a", "2026-01-31 23:59:59"),
]

LEGACY_FILES = [
    landed("dbf/f1/A.DBF", DBASE_PAYLOAD),
    landed("dbf/f1/A.dbf", DBASE_PAYLOAD[:-5]),
    landed("dbf/f1/titulo.dbf", DBASE_PAYLOAD[:70]),
    landed("dbf/f1/nada.dbf", b"\x03"),
    landed("dbf/f1/listado.dbf", None),
    *(
        landed(f"unpacked/u1/{name}", content)
        for name, content in FIXED_WIDTH_FILES.items()
    ),
    landed("unpacked/u1/solto._S", FIXED_WIDTH_RECORDS),
    landed("unpacked/u1/hospital.sql", SQL_DUMP),
    landed("unpacked/u2/hospital.sql", SQL_DUMP.replace(b"\n", b" \r\n")),
    landed("unpacked/u3/hospital.sql", b""),
    landed(
        "backups/2026-02/hospA-11-openbase-01-02-2026-06h00m.tar.gz",
        build_tar(FIXED_WIDTH_FILES | {"censo._S": FIXED_WIDTH_RECORDS}),
    ),
    landed(
        "backups/2026-02/hospB-11-openbase-01-02-2026-06h00m.tar.gz",
        build_tar({"senhas._S": b"", "alta._Sd": FIXED_WIDTH_LAYOUT}),
    ),
    landed(
        "backups/2026-02/hospC-11-openbase-31-02-2026-06h00m.tar.gz",
        build_tar(FIXED_WIDTH_FILES),
    ),
    landed(
        "backups/2026-02/hospA-11-sql-31-01-2026-06h00m.tar.gz",
        build_tar({"hospital.sql": SQL_DUMP}),
    ),
    landed(
        "backups/2026-02/hospA-11-sql-02-02-2026-06h00m.tar.gz",
        build_tar({"hospital.sql": SQL_DUMP})[:-4],
    ),
    landed(
        "backups/2026-01/hospA-12-sql-02-01-2026-06h00m.tar.gz",
        build_tar({"outro.sql": SQL_DUMP, "hospital.sql": SQL_DUMP}),
    ),
    landed(
        "backups/2026-01/hospA-12-sql-02-01-2026-24h00m.tar.gz",
        build_tar({"outro.sql": SQL_DUMP}),
    ),
    landed("backups/2026-01/hospA-13-sql-02-01-2026-06h00m.tar.gz", None),
]

BUILD_LOG = (
    b"before\n\x1b[0m10:00:01.129999 [info ] [MainThread]: Done \x1b[32mOK\x1b[0m\xff\xe2\x82 \xef\xbf\xbd\x01\x03\n"
    b"  10:00:02.000000 second line\n"
    b"\x1b[0m10:00:03.000000 [debug] hidden\n\x1b[0m10:00:04.000000 [warn ] [Thread-12 (]: Installing x\n"
    b"\x1b[0m10:00:05.000000 [error] [MainThread]:[ThreadPool]: UP TO DATE! \n\x1b[0m10:00:06.000000"
    b"\x1b[0m10:00:07.000000 [warn ] [WARNING][OldDeprecation]: x\x1b[0m10:00:08.000000 [info ] [Thread-1 ]:"
)

LISTING_FILES = [
    landed("logs/l1/build.log", BUILD_LOG),
    landed("logs/l2/build.log", "no records"),
    landed(
        "restore/units/a/UNIT_Historic_0000001_20260201_060000_OLD.bak", size_bytes=972
    ),
    landed("restore/units/b/unit_historic_0000001_20260201_060000.bak", size_bytes=973),
    landed(
        "restore/units/b/unit_historic_0000001_20260131_230000.bak", size_bytes=1280
    ),
    landed("restore/units/b/unit_historic_0000002_quebrado.bak", size_bytes=500_000),
    landed("restore/units/b/outro_00000031_20260201_060000.bak", size_bytes=2**52),
    landed("restore/vaccine/Vaccine_Historic_20260101_000000.bak", size_bytes=-1),
    landed(
        "restore/vaccine/x/vaccine_historic_20260102_000000.bak", size_bytes=996_147
    ),
    landed("restore/vaccine/vaccine_historic_20260103_000000_old.bak"),
    landed("mysql/daily/daily_a.sql.gz", modified="2025-11-12 21:00"),
    landed("mysql/daily/daily_b.sql.gz", modified="2025-11-11 02:59:59"),
    landed("mysql/daily/x/c_daily.sql.gz", modified="2026-02-09 03:00"),
    landed("mysql/weekly/weekly_b.sql.gz", modified="2025-11-11 03:00"),
    landed(".solto", modified="2026-01-01 00:00"),
]

LANDED_FILES = [
    *STOCK_FILES,
    *TABULAR_FILES,
    *ARCHIVE_FILES,
    *LEGACY_FILES,
    *LISTING_FILES,
]
