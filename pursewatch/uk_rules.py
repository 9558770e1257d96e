"""The built-in rule set, for three UK departments' monthly "spend over £25,000" files."""

from datetime import date

# The exact headers that each department publishes, in the order of ``schemas.LAYOUT_FIELDS``.
HEADERS = {
    "HMRC": (
        "Department family",
        "Entity",
        "Date",
        "Expense type",
        "Expense area",
        "Supplier",
        "Transaction number",
        "Amount",
        "Description",
        "Supplier Postcode",
    ),
    "Home Office": (
        "Department",
        "Entity",
        "Date",
        "Expense Type",
        "Expense Area",
        "Supplier",
        "Transaction Number",
        "Amount",
        None,
        None,
    ),
    "DfT": (
        "Department Family",
        "Entity",
        "Date",
        "Expense Type",
        "Expense Area",
        "Supplier",
        "Transaction No",
        " £ ",
        "Item Text",
        "Postal Code",
    ),
}

# Keywords by category. Earlier categories take precedence.
KEYWORDS = {
    "IT": (
        "software",
        "IT",
        "licence",
        "license",
        "system",
        "digital",
        "cloud",
        "hosting",
        "server",
        "hardware",
        "telephony",
        "computer",
        "laptop",
        "ICT",
        "infrastructure",
        "network",
        "data centre",
        "data center",
        "IT RUN",
        "END USER COMPUTER",
        "NETWORKING",
        "DATA CHARGES",
        "application licensing",
        "technical service",
        "connectivity",
    ),
    "Consultancy": (
        "consultancy",
        "consulting",
        "consultant",
        "advisory",
        "professional services",
        "technical",
        "organisational",
        "organizational",
        "market",
        "research",
        "audit",
        "accounting",
        "finance",
        "tax",
        "forensic",
        "HIRE OF CONSULTANTS",
        "MANAGEMENT CONSULT",
        "user research",
    ),
    "Construction": (
        "construction",
        "building",
        "infrastructure",
        "AUC",
        "capital",
        "renewal",
        "maintenance",
        "estate",
        "facilities",
        "refurbishment",
        "repair",
        "property",
        "leasehold",
        "BUILDING SERVICE",
        "ESTATE MANAGEMENT",
        "PROPERTY MAINTENANCE",
        "vessel maintenance",
        "motorcycle maintenance",
    ),
    "Operations": (
        "TOC",
        "train",
        "rail",
        "travel",
        "accommodation",
        "hotel",
        "vehicle",
        "fleet",
        "fuel",
        "fares",
        "aviation",
        "franchise",
        "utilities",
        "electricity",
        "gas",
        "water",
        "energy",
        "marketing",
        "advertising",
        "campaign",
        "media",
        "PR",
        "postal",
        "courier",
        "mail",
        "ARVAL FUEL",
        "RAIL FARES",
        "ASYLUM SEEKER TRAVEL",
        "eurocontrol",
        "flying charge",
        "corporate travel",
    ),
    "Legal": (
        "legal",
        "barrister",
        "solicitor",
        "counsel",
        "appeal",
        "litigation",
        "tribunal",
        "LEGAL ADVICE",
        "LEGAL REPRESENTATION",
        "ADVERSE LEGAL",
        "claim",
        "liability",
    ),
    "HR/Staffing": (
        "contingent labour",
        "mandays",
        "recruitment",
        "contractor",
        "agency",
        "temporary",
        "staffing",
        "personnel",
        "CONTINGENT LABOUR",
        "PROJECT MANDAYS",
        "AGENCY STAFF",
        "basic salary",
        "salary",
        "apprentice levy",
        "partner: staffing",
        "technical partner",
        "commercial partner",
    ),
    "Grants": (
        "grant",
        "grt",
        "subsidy",
        "subsid",
        "aid",
        "fund",
        "payment to",
        "transfer",
        "GRT AID",
        "CAP GRT",
        "CURR GRT",
        "CAPITAL GRANT",
        "grant in aid",
    ),
    "Administrative": (
        "business rates",
        "insurance",
        "car parking",
        "parking",
        "conference",
        "training",
        "learning",
        "subscription",
        "membership",
        "office",
        "stationery",
        "supplies",
        "camera",
        "equipment",
        "bank charges",
        "block charges",
        "service charge",
        "allocation",
        "PFI",
        "unitary",
        "suspense",
        "GR/IR",
        "CS LEARNING",
        "CONFERENCES",
        "BPO VOLUMETRIC",
        "DIRECT COSTS",
        "FM ALLOCATION",
        "printing",
        "non-stock",
        "expense claim",
    ),
}

# Categories for each department's 20 most common expense types, spelled exactly as published.
EXPENSE_TYPES = {
    "HMRC": {
        "PROJECT Mandays Supp": "HR/Staffing",
        "Utility Payments - electricity": "Operations",
        "PROJECT Mandays HMRC": "HR/Staffing",
        "Project Development": "IT",
        "Physical Hosting and Infrastructure": "IT",
        "System Maintenance": "IT",
        "Property Management Services (Irrecoverable VAT)": "Construction",
        "Project support": "IT",
        "Desktop Services": "IT",
        "Rent (Irrec VAT)": "Construction",
        "Virtual Hosting and Infrastructure": "IT",
        "IT Software Licenses and Support": "IT",
        "Employee education": "Administrative",
        "Contin Labor Build": "HR/Staffing",
        "Contracted Services": "Operations",
        "Consultancy - IT": "Consultancy",
        "Projects VAT irrec": "IT",
        "Tribunal appellant costs": "Legal",
        "Maintenance fees": "Construction",
        "Contingent Labour Build": "HR/Staffing",
    },
    "Home Office": {
        "IT RUN COST": "IT",
        "CONTINGENT LABOUR OTHER": "HR/Staffing",
        "OTHER ICT COSTS": "IT",
        "SYSTEM CLEARING": "IT",
        "FULL COST": "HR/Staffing",
        "RESEARCH AND DEVELOPMENT": "Consultancy",
        "HOSTING": "IT",
        "ASYLUM CASES": "Operations",
        "END USER COMPUTER SOFTWARE": "IT",
        "IN COUNTRY ESCORT": "Operations",
        "ADVICE": "Consultancy",
        "RUN COSTS": "Operations",
        "SPECIALIST USER SOFTWARE & HARDWARE": "IT",
        "BASIC SALARY": "HR/Staffing",
        "CONTRACTS": "Operations",
        "PROJECT": "IT",
        "LEGAL ADVICE": "Legal",
        "AD PRODUCTION": "Operations",
        "FLEET MANAGEMENT": "Operations",
        "OTHER": "Administrative",
    },
    "DfT": {
        "TA Cost AUC - Programme": "Construction",
        "TA Renewal of Roads - Capital": "Construction",
        "Subsidies Private Se": "Grants",
        "TA Renewal of Structures - Capital": "Construction",
        "Cap Grt Loc Auth": "Grants",
        "TA Cost AUC  Non SRN": "Construction",
        "CM - Lump Sum Fees": "Construction",
        "AUC - Phase 1": "Construction",
        "Contractor Costs": "HR/Staffing",
        "RM Cost Reimbursable": "Construction",
        "TA Cost AUC – Non SRN": "Construction",
        "Support Services": "Administrative",
        "Research": "Consultancy",
        "Professional Services": "Consultancy",
        "Cap Grt Pri Sec-Cos.": "Grants",
        "Mail Collection/Deli": "Operations",
        "IT Ser Running Costs": "IT",
        "Consultants Costs": "Consultancy",
        "PFI Service Payments": "Administrative",
        "TOCOpCosts(Pub)": "Operations",
    },
}

# Each department's 95th percentile payment in pounds, and the date these were calculated.
THRESHOLDS = {"HMRC": 934_000, "Home Office": 884_000, "DfT": 1_360_000}
THRESHOLDS_CALCULATED_ON = date(2025, 10, 29)
