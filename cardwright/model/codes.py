"""The seven reference code lists, and constants for the codes used in business rules."""

# Maps each code list name to its codes and their descriptions.
CODE_LISTS = {
    "document_type": {
        "DUI": "National Identity Document",
        "PAS": "Passport",
        "RES": "Resident Card",
        "MIN": "Minor Identity Card",
    },
    "status": {
        "ACT": "Active",
        "INA": "Inactive",
        "BLO": "Blocked",
        "CAN": "Cancelled",
        "DEC": "Deceased",
    },
    "account_type": {
        "SAV": "Savings Account",
        "CHK": "Checking Account",
        "CRD": "Credit Account",
    },
    "card_type": {"CRD": "Credit Card", "DEB": "Debit Card"},
    "address_type": {"RES": "Residence", "WRK": "Workplace", "MAI": "Mailing Address"},
    "transaction_origin": {
        "POS": "Point of Sale",
        "ATM": "ATM Withdrawal",
        "BRN": "Bank Branch",
        "WEB": "Online Purchase",
        "APP": "Mobile Application",
    },
    "transaction_type": {
        "PUR": "Purchase",
        "WIT": "Withdrawal",
        "REV": "Reversal",
        "PAY": "Payment",
        "ADJ": "Adjustment",
    },
}

ACTIVE = "ACT"
CLOSED_STATUSES = ["CAN", "INA"]

# Both an account type and a card type.
CREDIT = "CRD"

PURCHASE = "PUR"
WITHDRAWAL = "WIT"
REVERSAL = "REV"
PAYMENT = "PAY"
DEBIT_TYPES = [PURCHASE, WITHDRAWAL]
CREDIT_TYPES = [PAYMENT, REVERSAL]

ORIGINS = list(CODE_LISTS["transaction_origin"])
IN_PERSON_ORIGINS = ["POS", "ATM", "BRN"]

# Reserved actor names.
SYSTEM = "SYSTEM"
FRAUD_DESK = "FRAUD_DESK"
