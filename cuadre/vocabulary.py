"""Values that appear in the data. They stay in Spanish because dashboards filter on them."""

# Document directions (column ``grupo``).
ISSUED = "Emitido"
RECEIVED = "Recibido"

# Document types referenced by business rules.
INVOICE = "Factura electrónica"
ACKNOWLEDGEMENT = "Application response"

# Document types whose recipient is a natural person: payslips and contractor payments.
PERSON_TYPES = ("Nomina Individual", "Documento soporte con no obligados")

# Business categories.
SALE = "venta"
PURCHASE = "compra"
CONTRACTOR = "pago_prestadores"
PAYROLL = "nomina"
EVENT = "evento_dian"
TRADE = (SALE, PURCHASE)
COMMERCIAL = (SALE, PURCHASE, CONTRACTOR)
CATEGORIES = (SALE, PURCHASE, CONTRACTOR, PAYROLL, EVENT)

# Payment term codes and their labels.
CASH_CODE = "1"
CREDIT_CODE = "2"
PAYMENT_TERMS = {CASH_CODE: "Contado", CREDIT_CODE: "Crédito"}

# Labels used in the report tables.
NOT_APPLICABLE = "No aplica"
NO_DATA = "Sin dato"
NEW = "Nuevo"
RECURRING = "Recurrente"
ACTIVE = "Activo"
INACTIVE = "Inactivo"

# Invoice size bands in ascending order, and their thresholds before VAT.
SIZE_BANDS = (
    "1. Menos de 500 mil",
    "2. De 500 mil a 10 millones",
    "3. Más de 10 millones",
)
SMALL_INVOICE_BELOW = 500_000
LARGE_INVOICE_ABOVE = 10_000_000

# Months without an invoice after which a customer is inactive.
INACTIVE_AFTER_MONTHS = 3

# Month and day names; the week starts on Sunday.
MONTH_NAMES = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)
DAY_NAMES = ("domingo", "lunes", "martes", "miércoles", "jueves", "viernes", "sábado")
