"""Small synthetic golden dataset that covers all model boundary cases and passes all checks."""

from tests.builders import make_document, with_pseudonyms

LANDING_ROWS = [
    make_document(
        "E01", "sale", "2025-12-15", "801", "Alfa SAS", 1, 0, load=0, forma_de_pago="1"
    ),
    make_document(
        "E01", "sale", "2026-01-15", "801", "Alfa SAS", 595000, 95000, forma_de_pago="1"
    ),
    make_document(
        "E02", "sale", "2026-02-10", "801", "ALFA", 594999.99, 95000, forma_de_pago="2"
    ),
    make_document(
        "E03",
        "sale credit",
        "2026-02-20",
        "801",
        "Alfa SAS",
        119000,
        19000,
        forma_de_pago="1",
    ),
    make_document("E04", "sale", "2026-03-05", "802", "Beta", 11900000, 1900000),
    make_document(
        "E05",
        "sale",
        "2026-03-31",
        "802",
        "BETA",
        11900000.01,
        1900000,
        forma_de_pago="9",
    ),
    make_document(
        "E06",
        "purchase",
        "2026-01-20",
        "801",
        "Alfa SAS",
        238000,
        38000,
        forma_de_pago="2",
    ),
    make_document(
        "E07",
        "purchase credit",
        "2026-01-25",
        "803",
        "Gamma",
        59500,
        9500,
        forma_de_pago="1",
    ),
    make_document(
        "E08", "contractor", "2026-02-12", "2001", "Peña", 300000, 0, forma_de_pago="1"
    ),
    make_document("E09", "payslip", "2026-01-31", "1001", "Uno", 1000000, 0),
    make_document("E10", "payslip", "2026-05-15", "1001", "Uno", 600000, 0),
    make_document("E11", "payslip", "2026-05-31", "1001", "Uno", 600000, 0),
    make_document("E12", "event", "2026-04-02", "803", "Gamma", 0, 0),
]

GOLDEN_ROWS = [with_pseudonyms(row) for row in LANDING_ROWS]
