"""Declared schemas of the applicant and credit-history extracts.

Jobs read every extract with one of these schemas instead of inferring types,
so that a column's type never depends on the values in one file.
"""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

_TYPES = {"bigint": LongType(), "int": IntegerType(), "double": DoubleType(),
          "string": StringType()}

APPLICATION_TRAIN_DDL = (
    "SK_ID_CURR bigint, TARGET int, NAME_CONTRACT_TYPE string, CODE_GENDER string, "
    "FLAG_OWN_CAR string, FLAG_OWN_REALTY string, CNT_CHILDREN int, AMT_INCOME_TOTAL double, "
    "AMT_CREDIT double, AMT_ANNUITY double, AMT_GOODS_PRICE double, NAME_TYPE_SUITE string, "
    "NAME_INCOME_TYPE string, NAME_EDUCATION_TYPE string, NAME_FAMILY_STATUS string, "
    "NAME_HOUSING_TYPE string, REGION_POPULATION_RELATIVE double, DAYS_BIRTH int, "
    "DAYS_EMPLOYED int, DAYS_REGISTRATION double, DAYS_ID_PUBLISH int, OWN_CAR_AGE double, "
    "FLAG_MOBIL int, FLAG_EMP_PHONE int, FLAG_WORK_PHONE int, FLAG_PHONE int, "
    "FLAG_EMAIL int, OCCUPATION_TYPE string, CNT_FAM_MEMBERS double, "
    "REGION_RATING_CLIENT int, WEEKDAY_APPR_PROCESS_START string, "
    "HOUR_APPR_PROCESS_START int, REG_CITY_NOT_WORK_CITY int, ORGANIZATION_TYPE string, "
    "EXT_SOURCE_1 double, EXT_SOURCE_2 double, EXT_SOURCE_3 double, "
    "DAYS_LAST_PHONE_CHANGE double, FLAG_DOCUMENT_2 int, FLAG_DOCUMENT_3 int, "
    "FLAG_DOCUMENT_4 int, FLAG_DOCUMENT_5 int, FLAG_DOCUMENT_6 int, FLAG_DOCUMENT_7 int, "
    "FLAG_DOCUMENT_8 int, FLAG_DOCUMENT_9 int, FLAG_DOCUMENT_10 int, FLAG_DOCUMENT_11 int, "
    "FLAG_DOCUMENT_12 int, FLAG_DOCUMENT_13 int, FLAG_DOCUMENT_14 int, FLAG_DOCUMENT_15 int, "
    "FLAG_DOCUMENT_16 int, FLAG_DOCUMENT_17 int, FLAG_DOCUMENT_18 int, FLAG_DOCUMENT_19 int, "
    "FLAG_DOCUMENT_20 int, FLAG_DOCUMENT_21 int, AMT_REQ_CREDIT_BUREAU_YEAR double"
)
APPLICATION_TEST_DDL = (
    "SK_ID_CURR bigint, NAME_CONTRACT_TYPE string, CODE_GENDER string, FLAG_OWN_CAR string, "
    "FLAG_OWN_REALTY string, CNT_CHILDREN int, AMT_INCOME_TOTAL double, AMT_CREDIT double, "
    "AMT_ANNUITY double, AMT_GOODS_PRICE double, NAME_TYPE_SUITE string, "
    "NAME_INCOME_TYPE string, NAME_EDUCATION_TYPE string, NAME_FAMILY_STATUS string, "
    "NAME_HOUSING_TYPE string, REGION_POPULATION_RELATIVE double, DAYS_BIRTH int, "
    "DAYS_EMPLOYED int, DAYS_REGISTRATION double, DAYS_ID_PUBLISH int, OWN_CAR_AGE double, "
    "FLAG_MOBIL int, FLAG_EMP_PHONE int, FLAG_WORK_PHONE int, FLAG_PHONE int, "
    "FLAG_EMAIL int, OCCUPATION_TYPE string, CNT_FAM_MEMBERS double, "
    "REGION_RATING_CLIENT int, WEEKDAY_APPR_PROCESS_START string, "
    "HOUR_APPR_PROCESS_START int, REG_CITY_NOT_WORK_CITY int, ORGANIZATION_TYPE string, "
    "EXT_SOURCE_1 double, EXT_SOURCE_2 double, EXT_SOURCE_3 double, "
    "DAYS_LAST_PHONE_CHANGE double, FLAG_DOCUMENT_2 int, FLAG_DOCUMENT_3 int, "
    "FLAG_DOCUMENT_4 int, FLAG_DOCUMENT_5 int, FLAG_DOCUMENT_6 int, FLAG_DOCUMENT_7 int, "
    "FLAG_DOCUMENT_8 int, FLAG_DOCUMENT_9 int, FLAG_DOCUMENT_10 int, FLAG_DOCUMENT_11 int, "
    "FLAG_DOCUMENT_12 int, FLAG_DOCUMENT_13 int, FLAG_DOCUMENT_14 int, FLAG_DOCUMENT_15 int, "
    "FLAG_DOCUMENT_16 int, FLAG_DOCUMENT_17 int, FLAG_DOCUMENT_18 int, FLAG_DOCUMENT_19 int, "
    "FLAG_DOCUMENT_20 int, FLAG_DOCUMENT_21 int, AMT_REQ_CREDIT_BUREAU_YEAR double"
)
SAMPLE_SUBMISSION_DDL = (
    "SK_ID_CURR bigint, TARGET double"
)
BUREAU_DDL = (
    "SK_ID_BUREAU bigint, SK_ID_CURR bigint, CREDIT_ACTIVE string, CREDIT_CURRENCY string, "
    "DAYS_CREDIT int, CREDIT_DAY_OVERDUE int, DAYS_CREDIT_ENDDATE double, "
    "DAYS_ENDDATE_FACT double, AMT_CREDIT_MAX_OVERDUE double, CNT_CREDIT_PROLONG int, "
    "AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double, AMT_CREDIT_SUM_LIMIT double, "
    "AMT_CREDIT_SUM_OVERDUE double, CREDIT_TYPE string, DAYS_CREDIT_UPDATE int, "
    "AMT_ANNUITY double"
)
BUREAU_BALANCE_DDL = (
    "SK_ID_BUREAU bigint, MONTHS_BALANCE int, STATUS string"
)
PREVIOUS_APPLICATION_DDL = (
    "SK_ID_PREV bigint, SK_ID_CURR bigint, NAME_CONTRACT_TYPE string, AMT_ANNUITY double, "
    "AMT_APPLICATION double, AMT_CREDIT double, AMT_DOWN_PAYMENT double, "
    "AMT_GOODS_PRICE double, WEEKDAY_APPR_PROCESS_START string, HOUR_APPR_PROCESS_START int, "
    "FLAG_LAST_APPL_PER_CONTRACT string, NFLAG_LAST_APPL_IN_DAY int, "
    "RATE_DOWN_PAYMENT double, RATE_INTEREST_PRIMARY double, "
    "RATE_INTEREST_PRIVILEGED double, NAME_CASH_LOAN_PURPOSE string, "
    "NAME_CONTRACT_STATUS string, DAYS_DECISION int, NAME_PAYMENT_TYPE string, "
    "CODE_REJECT_REASON string, NAME_TYPE_SUITE string, NAME_CLIENT_TYPE string, "
    "NAME_GOODS_CATEGORY string, NAME_PORTFOLIO string, NAME_PRODUCT_TYPE string, "
    "CHANNEL_TYPE string, SELLERPLACE_AREA bigint, NAME_SELLER_INDUSTRY string, "
    "CNT_PAYMENT double, NAME_YIELD_GROUP string, PRODUCT_COMBINATION string, "
    "DAYS_FIRST_DRAWING double, DAYS_FIRST_DUE double, DAYS_LAST_DUE_1ST_VERSION double, "
    "DAYS_LAST_DUE double, DAYS_TERMINATION double, NFLAG_INSURED_ON_APPROVAL double"
)
POS_CASH_BALANCE_DDL = (
    "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE int, CNT_INSTALMENT double, "
    "CNT_INSTALMENT_FUTURE double, NAME_CONTRACT_STATUS string, SK_DPD int, SK_DPD_DEF int"
)
INSTALLMENTS_PAYMENTS_DDL = (
    "SK_ID_PREV bigint, SK_ID_CURR bigint, NUM_INSTALMENT_VERSION double, "
    "NUM_INSTALMENT_NUMBER int, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, "
    "AMT_INSTALMENT double, AMT_PAYMENT double"
)
CREDIT_CARD_BALANCE_DDL = (
    "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE int, AMT_BALANCE double, "
    "AMT_CREDIT_LIMIT_ACTUAL bigint, AMT_DRAWINGS_ATM_CURRENT double, "
    "AMT_DRAWINGS_CURRENT double, AMT_DRAWINGS_OTHER_CURRENT double, "
    "AMT_DRAWINGS_POS_CURRENT double, AMT_INST_MIN_REGULARITY double, "
    "AMT_PAYMENT_CURRENT double, AMT_PAYMENT_TOTAL_CURRENT double, "
    "AMT_RECEIVABLE_PRINCIPAL double, AMT_RECIVABLE double, AMT_TOTAL_RECEIVABLE double, "
    "CNT_DRAWINGS_ATM_CURRENT double, CNT_DRAWINGS_CURRENT int, "
    "CNT_DRAWINGS_OTHER_CURRENT double, CNT_DRAWINGS_POS_CURRENT double, "
    "CNT_INSTALMENT_MATURE_CUM double, NAME_CONTRACT_STATUS string, SK_DPD int, "
    "SK_DPD_DEF int"
)

SCHEMAS_DDL = {
    "application_train": APPLICATION_TRAIN_DDL,
    "application_test": APPLICATION_TEST_DDL,
    "sample_submission": SAMPLE_SUBMISSION_DDL,
    "bureau": BUREAU_DDL,
    "bureau_balance": BUREAU_BALANCE_DDL,
    "previous_application": PREVIOUS_APPLICATION_DDL,
    "pos_cash_balance": POS_CASH_BALANCE_DDL,
    "installments_payments": INSTALLMENTS_PAYMENTS_DDL,
    "credit_card_balance": CREDIT_CARD_BALANCE_DDL,
}

# The five history tables keyed by applicant, and the two-level bureau pair.
HISTORY_TABLES = ["bureau", "bureau_balance", "previous_application", "pos_cash_balance",
                  "installments_payments", "credit_card_balance"]
ALL_TABLES = ["application_train", "application_test", "sample_submission"] + HISTORY_TABLES


def schema_of(name: str) -> StructType:
    """The declared StructType of one extract."""
    fields = []
    for item in SCHEMAS_DDL[name].split(","):
        column, type_name = item.split()
        fields.append(StructField(column, _TYPES[type_name], True))
    return StructType(fields)
