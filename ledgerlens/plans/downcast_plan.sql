-- Narrowest type holding each numeric column's min and max; columns with nulls keep their type.
SELECT 'application_train' AS table_name, 'SK_ID_CURR' AS column_name, 'bigint' AS source_type, CASE WHEN count(*) FILTER (WHERE SK_ID_CURR IS NULL) > 0 OR min(SK_ID_CURR) IS NULL THEN 'bigint' ELSE CASE WHEN min(SK_ID_CURR) >= -128 AND max(SK_ID_CURR) <= 127 THEN 'tinyint' WHEN min(SK_ID_CURR) >= -32768 AND max(SK_ID_CURR) <= 32767 THEN 'smallint' WHEN min(SK_ID_CURR) >= -2147483648 AND max(SK_ID_CURR) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE SK_ID_CURR IS NULL) > 0 OR min(SK_ID_CURR) IS NULL THEN 'bigint' ELSE CASE WHEN min(SK_ID_CURR) >= -128 AND max(SK_ID_CURR) <= 127 THEN 'tinyint' WHEN min(SK_ID_CURR) >= -32768 AND max(SK_ID_CURR) <= 32767 THEN 'smallint' WHEN min(SK_ID_CURR) >= -2147483648 AND max(SK_ID_CURR) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'bigint' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'TARGET' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE TARGET IS NULL) > 0 OR min(TARGET) IS NULL THEN 'int' ELSE CASE WHEN min(TARGET) >= -128 AND max(TARGET) <= 127 THEN 'tinyint' WHEN min(TARGET) >= -32768 AND max(TARGET) <= 32767 THEN 'smallint' WHEN min(TARGET) >= -2147483648 AND max(TARGET) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE TARGET IS NULL) > 0 OR min(TARGET) IS NULL THEN 'int' ELSE CASE WHEN min(TARGET) >= -128 AND max(TARGET) <= 127 THEN 'tinyint' WHEN min(TARGET) >= -32768 AND max(TARGET) <= 32767 THEN 'smallint' WHEN min(TARGET) >= -2147483648 AND max(TARGET) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'CNT_CHILDREN' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE CNT_CHILDREN IS NULL) > 0 OR min(CNT_CHILDREN) IS NULL THEN 'int' ELSE CASE WHEN min(CNT_CHILDREN) >= -128 AND max(CNT_CHILDREN) <= 127 THEN 'tinyint' WHEN min(CNT_CHILDREN) >= -32768 AND max(CNT_CHILDREN) <= 32767 THEN 'smallint' WHEN min(CNT_CHILDREN) >= -2147483648 AND max(CNT_CHILDREN) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE CNT_CHILDREN IS NULL) > 0 OR min(CNT_CHILDREN) IS NULL THEN 'int' ELSE CASE WHEN min(CNT_CHILDREN) >= -128 AND max(CNT_CHILDREN) <= 127 THEN 'tinyint' WHEN min(CNT_CHILDREN) >= -32768 AND max(CNT_CHILDREN) <= 32767 THEN 'smallint' WHEN min(CNT_CHILDREN) >= -2147483648 AND max(CNT_CHILDREN) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_INCOME_TOTAL' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_INCOME_TOTAL IS NULL) > 0 OR min(AMT_INCOME_TOTAL) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_INCOME_TOTAL) >= -3.4028234663852886e38 AND max(AMT_INCOME_TOTAL) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_INCOME_TOTAL IS NULL) > 0 OR min(AMT_INCOME_TOTAL) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_INCOME_TOTAL) >= -3.4028234663852886e38 AND max(AMT_INCOME_TOTAL) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_CREDIT' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_CREDIT IS NULL) > 0 OR min(AMT_CREDIT) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_CREDIT) >= -3.4028234663852886e38 AND max(AMT_CREDIT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_CREDIT IS NULL) > 0 OR min(AMT_CREDIT) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_CREDIT) >= -3.4028234663852886e38 AND max(AMT_CREDIT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_ANNUITY' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_ANNUITY IS NULL) > 0 OR min(AMT_ANNUITY) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_ANNUITY) >= -3.4028234663852886e38 AND max(AMT_ANNUITY) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_ANNUITY IS NULL) > 0 OR min(AMT_ANNUITY) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_ANNUITY) >= -3.4028234663852886e38 AND max(AMT_ANNUITY) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_GOODS_PRICE' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_GOODS_PRICE IS NULL) > 0 OR min(AMT_GOODS_PRICE) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_GOODS_PRICE) >= -3.4028234663852886e38 AND max(AMT_GOODS_PRICE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_GOODS_PRICE IS NULL) > 0 OR min(AMT_GOODS_PRICE) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_GOODS_PRICE) >= -3.4028234663852886e38 AND max(AMT_GOODS_PRICE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'REGION_POPULATION_RELATIVE' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE REGION_POPULATION_RELATIVE IS NULL) > 0 OR min(REGION_POPULATION_RELATIVE) IS NULL THEN 'double' ELSE CASE WHEN min(REGION_POPULATION_RELATIVE) >= -3.4028234663852886e38 AND max(REGION_POPULATION_RELATIVE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE REGION_POPULATION_RELATIVE IS NULL) > 0 OR min(REGION_POPULATION_RELATIVE) IS NULL THEN 'double' ELSE CASE WHEN min(REGION_POPULATION_RELATIVE) >= -3.4028234663852886e38 AND max(REGION_POPULATION_RELATIVE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_BIRTH' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE DAYS_BIRTH IS NULL) > 0 OR min(DAYS_BIRTH) IS NULL THEN 'int' ELSE CASE WHEN min(DAYS_BIRTH) >= -128 AND max(DAYS_BIRTH) <= 127 THEN 'tinyint' WHEN min(DAYS_BIRTH) >= -32768 AND max(DAYS_BIRTH) <= 32767 THEN 'smallint' WHEN min(DAYS_BIRTH) >= -2147483648 AND max(DAYS_BIRTH) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE DAYS_BIRTH IS NULL) > 0 OR min(DAYS_BIRTH) IS NULL THEN 'int' ELSE CASE WHEN min(DAYS_BIRTH) >= -128 AND max(DAYS_BIRTH) <= 127 THEN 'tinyint' WHEN min(DAYS_BIRTH) >= -32768 AND max(DAYS_BIRTH) <= 32767 THEN 'smallint' WHEN min(DAYS_BIRTH) >= -2147483648 AND max(DAYS_BIRTH) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_EMPLOYED' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE DAYS_EMPLOYED IS NULL) > 0 OR min(DAYS_EMPLOYED) IS NULL THEN 'int' ELSE CASE WHEN min(DAYS_EMPLOYED) >= -128 AND max(DAYS_EMPLOYED) <= 127 THEN 'tinyint' WHEN min(DAYS_EMPLOYED) >= -32768 AND max(DAYS_EMPLOYED) <= 32767 THEN 'smallint' WHEN min(DAYS_EMPLOYED) >= -2147483648 AND max(DAYS_EMPLOYED) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE DAYS_EMPLOYED IS NULL) > 0 OR min(DAYS_EMPLOYED) IS NULL THEN 'int' ELSE CASE WHEN min(DAYS_EMPLOYED) >= -128 AND max(DAYS_EMPLOYED) <= 127 THEN 'tinyint' WHEN min(DAYS_EMPLOYED) >= -32768 AND max(DAYS_EMPLOYED) <= 32767 THEN 'smallint' WHEN min(DAYS_EMPLOYED) >= -2147483648 AND max(DAYS_EMPLOYED) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_REGISTRATION' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE DAYS_REGISTRATION IS NULL) > 0 OR min(DAYS_REGISTRATION) IS NULL THEN 'double' ELSE CASE WHEN min(DAYS_REGISTRATION) >= -3.4028234663852886e38 AND max(DAYS_REGISTRATION) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE DAYS_REGISTRATION IS NULL) > 0 OR min(DAYS_REGISTRATION) IS NULL THEN 'double' ELSE CASE WHEN min(DAYS_REGISTRATION) >= -3.4028234663852886e38 AND max(DAYS_REGISTRATION) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_ID_PUBLISH' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE DAYS_ID_PUBLISH IS NULL) > 0 OR min(DAYS_ID_PUBLISH) IS NULL THEN 'int' ELSE CASE WHEN min(DAYS_ID_PUBLISH) >= -128 AND max(DAYS_ID_PUBLISH) <= 127 THEN 'tinyint' WHEN min(DAYS_ID_PUBLISH) >= -32768 AND max(DAYS_ID_PUBLISH) <= 32767 THEN 'smallint' WHEN min(DAYS_ID_PUBLISH) >= -2147483648 AND max(DAYS_ID_PUBLISH) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE DAYS_ID_PUBLISH IS NULL) > 0 OR min(DAYS_ID_PUBLISH) IS NULL THEN 'int' ELSE CASE WHEN min(DAYS_ID_PUBLISH) >= -128 AND max(DAYS_ID_PUBLISH) <= 127 THEN 'tinyint' WHEN min(DAYS_ID_PUBLISH) >= -32768 AND max(DAYS_ID_PUBLISH) <= 32767 THEN 'smallint' WHEN min(DAYS_ID_PUBLISH) >= -2147483648 AND max(DAYS_ID_PUBLISH) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'OWN_CAR_AGE' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE OWN_CAR_AGE IS NULL) > 0 OR min(OWN_CAR_AGE) IS NULL THEN 'double' ELSE CASE WHEN min(OWN_CAR_AGE) >= -3.4028234663852886e38 AND max(OWN_CAR_AGE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE OWN_CAR_AGE IS NULL) > 0 OR min(OWN_CAR_AGE) IS NULL THEN 'double' ELSE CASE WHEN min(OWN_CAR_AGE) >= -3.4028234663852886e38 AND max(OWN_CAR_AGE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_MOBIL' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_MOBIL IS NULL) > 0 OR min(FLAG_MOBIL) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_MOBIL) >= -128 AND max(FLAG_MOBIL) <= 127 THEN 'tinyint' WHEN min(FLAG_MOBIL) >= -32768 AND max(FLAG_MOBIL) <= 32767 THEN 'smallint' WHEN min(FLAG_MOBIL) >= -2147483648 AND max(FLAG_MOBIL) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_MOBIL IS NULL) > 0 OR min(FLAG_MOBIL) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_MOBIL) >= -128 AND max(FLAG_MOBIL) <= 127 THEN 'tinyint' WHEN min(FLAG_MOBIL) >= -32768 AND max(FLAG_MOBIL) <= 32767 THEN 'smallint' WHEN min(FLAG_MOBIL) >= -2147483648 AND max(FLAG_MOBIL) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_EMP_PHONE' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_EMP_PHONE IS NULL) > 0 OR min(FLAG_EMP_PHONE) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_EMP_PHONE) >= -128 AND max(FLAG_EMP_PHONE) <= 127 THEN 'tinyint' WHEN min(FLAG_EMP_PHONE) >= -32768 AND max(FLAG_EMP_PHONE) <= 32767 THEN 'smallint' WHEN min(FLAG_EMP_PHONE) >= -2147483648 AND max(FLAG_EMP_PHONE) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_EMP_PHONE IS NULL) > 0 OR min(FLAG_EMP_PHONE) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_EMP_PHONE) >= -128 AND max(FLAG_EMP_PHONE) <= 127 THEN 'tinyint' WHEN min(FLAG_EMP_PHONE) >= -32768 AND max(FLAG_EMP_PHONE) <= 32767 THEN 'smallint' WHEN min(FLAG_EMP_PHONE) >= -2147483648 AND max(FLAG_EMP_PHONE) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_WORK_PHONE' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_WORK_PHONE IS NULL) > 0 OR min(FLAG_WORK_PHONE) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_WORK_PHONE) >= -128 AND max(FLAG_WORK_PHONE) <= 127 THEN 'tinyint' WHEN min(FLAG_WORK_PHONE) >= -32768 AND max(FLAG_WORK_PHONE) <= 32767 THEN 'smallint' WHEN min(FLAG_WORK_PHONE) >= -2147483648 AND max(FLAG_WORK_PHONE) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_WORK_PHONE IS NULL) > 0 OR min(FLAG_WORK_PHONE) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_WORK_PHONE) >= -128 AND max(FLAG_WORK_PHONE) <= 127 THEN 'tinyint' WHEN min(FLAG_WORK_PHONE) >= -32768 AND max(FLAG_WORK_PHONE) <= 32767 THEN 'smallint' WHEN min(FLAG_WORK_PHONE) >= -2147483648 AND max(FLAG_WORK_PHONE) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_PHONE' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_PHONE IS NULL) > 0 OR min(FLAG_PHONE) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_PHONE) >= -128 AND max(FLAG_PHONE) <= 127 THEN 'tinyint' WHEN min(FLAG_PHONE) >= -32768 AND max(FLAG_PHONE) <= 32767 THEN 'smallint' WHEN min(FLAG_PHONE) >= -2147483648 AND max(FLAG_PHONE) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_PHONE IS NULL) > 0 OR min(FLAG_PHONE) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_PHONE) >= -128 AND max(FLAG_PHONE) <= 127 THEN 'tinyint' WHEN min(FLAG_PHONE) >= -32768 AND max(FLAG_PHONE) <= 32767 THEN 'smallint' WHEN min(FLAG_PHONE) >= -2147483648 AND max(FLAG_PHONE) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_EMAIL' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_EMAIL IS NULL) > 0 OR min(FLAG_EMAIL) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_EMAIL) >= -128 AND max(FLAG_EMAIL) <= 127 THEN 'tinyint' WHEN min(FLAG_EMAIL) >= -32768 AND max(FLAG_EMAIL) <= 32767 THEN 'smallint' WHEN min(FLAG_EMAIL) >= -2147483648 AND max(FLAG_EMAIL) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_EMAIL IS NULL) > 0 OR min(FLAG_EMAIL) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_EMAIL) >= -128 AND max(FLAG_EMAIL) <= 127 THEN 'tinyint' WHEN min(FLAG_EMAIL) >= -32768 AND max(FLAG_EMAIL) <= 32767 THEN 'smallint' WHEN min(FLAG_EMAIL) >= -2147483648 AND max(FLAG_EMAIL) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'CNT_FAM_MEMBERS' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE CNT_FAM_MEMBERS IS NULL) > 0 OR min(CNT_FAM_MEMBERS) IS NULL THEN 'double' ELSE CASE WHEN min(CNT_FAM_MEMBERS) >= -3.4028234663852886e38 AND max(CNT_FAM_MEMBERS) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE CNT_FAM_MEMBERS IS NULL) > 0 OR min(CNT_FAM_MEMBERS) IS NULL THEN 'double' ELSE CASE WHEN min(CNT_FAM_MEMBERS) >= -3.4028234663852886e38 AND max(CNT_FAM_MEMBERS) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'REGION_RATING_CLIENT' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE REGION_RATING_CLIENT IS NULL) > 0 OR min(REGION_RATING_CLIENT) IS NULL THEN 'int' ELSE CASE WHEN min(REGION_RATING_CLIENT) >= -128 AND max(REGION_RATING_CLIENT) <= 127 THEN 'tinyint' WHEN min(REGION_RATING_CLIENT) >= -32768 AND max(REGION_RATING_CLIENT) <= 32767 THEN 'smallint' WHEN min(REGION_RATING_CLIENT) >= -2147483648 AND max(REGION_RATING_CLIENT) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE REGION_RATING_CLIENT IS NULL) > 0 OR min(REGION_RATING_CLIENT) IS NULL THEN 'int' ELSE CASE WHEN min(REGION_RATING_CLIENT) >= -128 AND max(REGION_RATING_CLIENT) <= 127 THEN 'tinyint' WHEN min(REGION_RATING_CLIENT) >= -32768 AND max(REGION_RATING_CLIENT) <= 32767 THEN 'smallint' WHEN min(REGION_RATING_CLIENT) >= -2147483648 AND max(REGION_RATING_CLIENT) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'HOUR_APPR_PROCESS_START' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE HOUR_APPR_PROCESS_START IS NULL) > 0 OR min(HOUR_APPR_PROCESS_START) IS NULL THEN 'int' ELSE CASE WHEN min(HOUR_APPR_PROCESS_START) >= -128 AND max(HOUR_APPR_PROCESS_START) <= 127 THEN 'tinyint' WHEN min(HOUR_APPR_PROCESS_START) >= -32768 AND max(HOUR_APPR_PROCESS_START) <= 32767 THEN 'smallint' WHEN min(HOUR_APPR_PROCESS_START) >= -2147483648 AND max(HOUR_APPR_PROCESS_START) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE HOUR_APPR_PROCESS_START IS NULL) > 0 OR min(HOUR_APPR_PROCESS_START) IS NULL THEN 'int' ELSE CASE WHEN min(HOUR_APPR_PROCESS_START) >= -128 AND max(HOUR_APPR_PROCESS_START) <= 127 THEN 'tinyint' WHEN min(HOUR_APPR_PROCESS_START) >= -32768 AND max(HOUR_APPR_PROCESS_START) <= 32767 THEN 'smallint' WHEN min(HOUR_APPR_PROCESS_START) >= -2147483648 AND max(HOUR_APPR_PROCESS_START) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'REG_CITY_NOT_WORK_CITY' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE REG_CITY_NOT_WORK_CITY IS NULL) > 0 OR min(REG_CITY_NOT_WORK_CITY) IS NULL THEN 'int' ELSE CASE WHEN min(REG_CITY_NOT_WORK_CITY) >= -128 AND max(REG_CITY_NOT_WORK_CITY) <= 127 THEN 'tinyint' WHEN min(REG_CITY_NOT_WORK_CITY) >= -32768 AND max(REG_CITY_NOT_WORK_CITY) <= 32767 THEN 'smallint' WHEN min(REG_CITY_NOT_WORK_CITY) >= -2147483648 AND max(REG_CITY_NOT_WORK_CITY) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE REG_CITY_NOT_WORK_CITY IS NULL) > 0 OR min(REG_CITY_NOT_WORK_CITY) IS NULL THEN 'int' ELSE CASE WHEN min(REG_CITY_NOT_WORK_CITY) >= -128 AND max(REG_CITY_NOT_WORK_CITY) <= 127 THEN 'tinyint' WHEN min(REG_CITY_NOT_WORK_CITY) >= -32768 AND max(REG_CITY_NOT_WORK_CITY) <= 32767 THEN 'smallint' WHEN min(REG_CITY_NOT_WORK_CITY) >= -2147483648 AND max(REG_CITY_NOT_WORK_CITY) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'EXT_SOURCE_1' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE EXT_SOURCE_1 IS NULL) > 0 OR min(EXT_SOURCE_1) IS NULL THEN 'double' ELSE CASE WHEN min(EXT_SOURCE_1) >= -3.4028234663852886e38 AND max(EXT_SOURCE_1) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE EXT_SOURCE_1 IS NULL) > 0 OR min(EXT_SOURCE_1) IS NULL THEN 'double' ELSE CASE WHEN min(EXT_SOURCE_1) >= -3.4028234663852886e38 AND max(EXT_SOURCE_1) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'EXT_SOURCE_2' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE EXT_SOURCE_2 IS NULL) > 0 OR min(EXT_SOURCE_2) IS NULL THEN 'double' ELSE CASE WHEN min(EXT_SOURCE_2) >= -3.4028234663852886e38 AND max(EXT_SOURCE_2) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE EXT_SOURCE_2 IS NULL) > 0 OR min(EXT_SOURCE_2) IS NULL THEN 'double' ELSE CASE WHEN min(EXT_SOURCE_2) >= -3.4028234663852886e38 AND max(EXT_SOURCE_2) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'EXT_SOURCE_3' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE EXT_SOURCE_3 IS NULL) > 0 OR min(EXT_SOURCE_3) IS NULL THEN 'double' ELSE CASE WHEN min(EXT_SOURCE_3) >= -3.4028234663852886e38 AND max(EXT_SOURCE_3) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE EXT_SOURCE_3 IS NULL) > 0 OR min(EXT_SOURCE_3) IS NULL THEN 'double' ELSE CASE WHEN min(EXT_SOURCE_3) >= -3.4028234663852886e38 AND max(EXT_SOURCE_3) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_LAST_PHONE_CHANGE' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE DAYS_LAST_PHONE_CHANGE IS NULL) > 0 OR min(DAYS_LAST_PHONE_CHANGE) IS NULL THEN 'double' ELSE CASE WHEN min(DAYS_LAST_PHONE_CHANGE) >= -3.4028234663852886e38 AND max(DAYS_LAST_PHONE_CHANGE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE DAYS_LAST_PHONE_CHANGE IS NULL) > 0 OR min(DAYS_LAST_PHONE_CHANGE) IS NULL THEN 'double' ELSE CASE WHEN min(DAYS_LAST_PHONE_CHANGE) >= -3.4028234663852886e38 AND max(DAYS_LAST_PHONE_CHANGE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_2' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_2 IS NULL) > 0 OR min(FLAG_DOCUMENT_2) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_2) >= -128 AND max(FLAG_DOCUMENT_2) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_2) >= -32768 AND max(FLAG_DOCUMENT_2) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_2) >= -2147483648 AND max(FLAG_DOCUMENT_2) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_2 IS NULL) > 0 OR min(FLAG_DOCUMENT_2) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_2) >= -128 AND max(FLAG_DOCUMENT_2) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_2) >= -32768 AND max(FLAG_DOCUMENT_2) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_2) >= -2147483648 AND max(FLAG_DOCUMENT_2) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_3' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_3 IS NULL) > 0 OR min(FLAG_DOCUMENT_3) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_3) >= -128 AND max(FLAG_DOCUMENT_3) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_3) >= -32768 AND max(FLAG_DOCUMENT_3) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_3) >= -2147483648 AND max(FLAG_DOCUMENT_3) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_3 IS NULL) > 0 OR min(FLAG_DOCUMENT_3) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_3) >= -128 AND max(FLAG_DOCUMENT_3) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_3) >= -32768 AND max(FLAG_DOCUMENT_3) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_3) >= -2147483648 AND max(FLAG_DOCUMENT_3) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_4' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_4 IS NULL) > 0 OR min(FLAG_DOCUMENT_4) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_4) >= -128 AND max(FLAG_DOCUMENT_4) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_4) >= -32768 AND max(FLAG_DOCUMENT_4) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_4) >= -2147483648 AND max(FLAG_DOCUMENT_4) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_4 IS NULL) > 0 OR min(FLAG_DOCUMENT_4) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_4) >= -128 AND max(FLAG_DOCUMENT_4) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_4) >= -32768 AND max(FLAG_DOCUMENT_4) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_4) >= -2147483648 AND max(FLAG_DOCUMENT_4) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_5' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_5 IS NULL) > 0 OR min(FLAG_DOCUMENT_5) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_5) >= -128 AND max(FLAG_DOCUMENT_5) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_5) >= -32768 AND max(FLAG_DOCUMENT_5) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_5) >= -2147483648 AND max(FLAG_DOCUMENT_5) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_5 IS NULL) > 0 OR min(FLAG_DOCUMENT_5) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_5) >= -128 AND max(FLAG_DOCUMENT_5) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_5) >= -32768 AND max(FLAG_DOCUMENT_5) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_5) >= -2147483648 AND max(FLAG_DOCUMENT_5) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_6' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_6 IS NULL) > 0 OR min(FLAG_DOCUMENT_6) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_6) >= -128 AND max(FLAG_DOCUMENT_6) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_6) >= -32768 AND max(FLAG_DOCUMENT_6) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_6) >= -2147483648 AND max(FLAG_DOCUMENT_6) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_6 IS NULL) > 0 OR min(FLAG_DOCUMENT_6) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_6) >= -128 AND max(FLAG_DOCUMENT_6) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_6) >= -32768 AND max(FLAG_DOCUMENT_6) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_6) >= -2147483648 AND max(FLAG_DOCUMENT_6) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_7' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_7 IS NULL) > 0 OR min(FLAG_DOCUMENT_7) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_7) >= -128 AND max(FLAG_DOCUMENT_7) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_7) >= -32768 AND max(FLAG_DOCUMENT_7) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_7) >= -2147483648 AND max(FLAG_DOCUMENT_7) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_7 IS NULL) > 0 OR min(FLAG_DOCUMENT_7) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_7) >= -128 AND max(FLAG_DOCUMENT_7) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_7) >= -32768 AND max(FLAG_DOCUMENT_7) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_7) >= -2147483648 AND max(FLAG_DOCUMENT_7) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_8' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_8 IS NULL) > 0 OR min(FLAG_DOCUMENT_8) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_8) >= -128 AND max(FLAG_DOCUMENT_8) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_8) >= -32768 AND max(FLAG_DOCUMENT_8) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_8) >= -2147483648 AND max(FLAG_DOCUMENT_8) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_8 IS NULL) > 0 OR min(FLAG_DOCUMENT_8) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_8) >= -128 AND max(FLAG_DOCUMENT_8) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_8) >= -32768 AND max(FLAG_DOCUMENT_8) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_8) >= -2147483648 AND max(FLAG_DOCUMENT_8) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_9' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_9 IS NULL) > 0 OR min(FLAG_DOCUMENT_9) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_9) >= -128 AND max(FLAG_DOCUMENT_9) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_9) >= -32768 AND max(FLAG_DOCUMENT_9) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_9) >= -2147483648 AND max(FLAG_DOCUMENT_9) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_9 IS NULL) > 0 OR min(FLAG_DOCUMENT_9) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_9) >= -128 AND max(FLAG_DOCUMENT_9) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_9) >= -32768 AND max(FLAG_DOCUMENT_9) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_9) >= -2147483648 AND max(FLAG_DOCUMENT_9) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_10' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_10 IS NULL) > 0 OR min(FLAG_DOCUMENT_10) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_10) >= -128 AND max(FLAG_DOCUMENT_10) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_10) >= -32768 AND max(FLAG_DOCUMENT_10) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_10) >= -2147483648 AND max(FLAG_DOCUMENT_10) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_10 IS NULL) > 0 OR min(FLAG_DOCUMENT_10) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_10) >= -128 AND max(FLAG_DOCUMENT_10) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_10) >= -32768 AND max(FLAG_DOCUMENT_10) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_10) >= -2147483648 AND max(FLAG_DOCUMENT_10) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_11' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_11 IS NULL) > 0 OR min(FLAG_DOCUMENT_11) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_11) >= -128 AND max(FLAG_DOCUMENT_11) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_11) >= -32768 AND max(FLAG_DOCUMENT_11) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_11) >= -2147483648 AND max(FLAG_DOCUMENT_11) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_11 IS NULL) > 0 OR min(FLAG_DOCUMENT_11) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_11) >= -128 AND max(FLAG_DOCUMENT_11) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_11) >= -32768 AND max(FLAG_DOCUMENT_11) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_11) >= -2147483648 AND max(FLAG_DOCUMENT_11) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_12' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_12 IS NULL) > 0 OR min(FLAG_DOCUMENT_12) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_12) >= -128 AND max(FLAG_DOCUMENT_12) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_12) >= -32768 AND max(FLAG_DOCUMENT_12) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_12) >= -2147483648 AND max(FLAG_DOCUMENT_12) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_12 IS NULL) > 0 OR min(FLAG_DOCUMENT_12) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_12) >= -128 AND max(FLAG_DOCUMENT_12) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_12) >= -32768 AND max(FLAG_DOCUMENT_12) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_12) >= -2147483648 AND max(FLAG_DOCUMENT_12) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_13' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_13 IS NULL) > 0 OR min(FLAG_DOCUMENT_13) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_13) >= -128 AND max(FLAG_DOCUMENT_13) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_13) >= -32768 AND max(FLAG_DOCUMENT_13) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_13) >= -2147483648 AND max(FLAG_DOCUMENT_13) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_13 IS NULL) > 0 OR min(FLAG_DOCUMENT_13) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_13) >= -128 AND max(FLAG_DOCUMENT_13) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_13) >= -32768 AND max(FLAG_DOCUMENT_13) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_13) >= -2147483648 AND max(FLAG_DOCUMENT_13) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_14' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_14 IS NULL) > 0 OR min(FLAG_DOCUMENT_14) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_14) >= -128 AND max(FLAG_DOCUMENT_14) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_14) >= -32768 AND max(FLAG_DOCUMENT_14) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_14) >= -2147483648 AND max(FLAG_DOCUMENT_14) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_14 IS NULL) > 0 OR min(FLAG_DOCUMENT_14) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_14) >= -128 AND max(FLAG_DOCUMENT_14) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_14) >= -32768 AND max(FLAG_DOCUMENT_14) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_14) >= -2147483648 AND max(FLAG_DOCUMENT_14) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_15' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_15 IS NULL) > 0 OR min(FLAG_DOCUMENT_15) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_15) >= -128 AND max(FLAG_DOCUMENT_15) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_15) >= -32768 AND max(FLAG_DOCUMENT_15) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_15) >= -2147483648 AND max(FLAG_DOCUMENT_15) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_15 IS NULL) > 0 OR min(FLAG_DOCUMENT_15) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_15) >= -128 AND max(FLAG_DOCUMENT_15) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_15) >= -32768 AND max(FLAG_DOCUMENT_15) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_15) >= -2147483648 AND max(FLAG_DOCUMENT_15) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_16' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_16 IS NULL) > 0 OR min(FLAG_DOCUMENT_16) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_16) >= -128 AND max(FLAG_DOCUMENT_16) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_16) >= -32768 AND max(FLAG_DOCUMENT_16) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_16) >= -2147483648 AND max(FLAG_DOCUMENT_16) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_16 IS NULL) > 0 OR min(FLAG_DOCUMENT_16) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_16) >= -128 AND max(FLAG_DOCUMENT_16) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_16) >= -32768 AND max(FLAG_DOCUMENT_16) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_16) >= -2147483648 AND max(FLAG_DOCUMENT_16) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_17' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_17 IS NULL) > 0 OR min(FLAG_DOCUMENT_17) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_17) >= -128 AND max(FLAG_DOCUMENT_17) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_17) >= -32768 AND max(FLAG_DOCUMENT_17) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_17) >= -2147483648 AND max(FLAG_DOCUMENT_17) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_17 IS NULL) > 0 OR min(FLAG_DOCUMENT_17) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_17) >= -128 AND max(FLAG_DOCUMENT_17) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_17) >= -32768 AND max(FLAG_DOCUMENT_17) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_17) >= -2147483648 AND max(FLAG_DOCUMENT_17) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_18' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_18 IS NULL) > 0 OR min(FLAG_DOCUMENT_18) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_18) >= -128 AND max(FLAG_DOCUMENT_18) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_18) >= -32768 AND max(FLAG_DOCUMENT_18) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_18) >= -2147483648 AND max(FLAG_DOCUMENT_18) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_18 IS NULL) > 0 OR min(FLAG_DOCUMENT_18) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_18) >= -128 AND max(FLAG_DOCUMENT_18) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_18) >= -32768 AND max(FLAG_DOCUMENT_18) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_18) >= -2147483648 AND max(FLAG_DOCUMENT_18) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_19' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_19 IS NULL) > 0 OR min(FLAG_DOCUMENT_19) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_19) >= -128 AND max(FLAG_DOCUMENT_19) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_19) >= -32768 AND max(FLAG_DOCUMENT_19) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_19) >= -2147483648 AND max(FLAG_DOCUMENT_19) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_19 IS NULL) > 0 OR min(FLAG_DOCUMENT_19) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_19) >= -128 AND max(FLAG_DOCUMENT_19) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_19) >= -32768 AND max(FLAG_DOCUMENT_19) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_19) >= -2147483648 AND max(FLAG_DOCUMENT_19) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_20' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_20 IS NULL) > 0 OR min(FLAG_DOCUMENT_20) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_20) >= -128 AND max(FLAG_DOCUMENT_20) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_20) >= -32768 AND max(FLAG_DOCUMENT_20) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_20) >= -2147483648 AND max(FLAG_DOCUMENT_20) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_20 IS NULL) > 0 OR min(FLAG_DOCUMENT_20) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_20) >= -128 AND max(FLAG_DOCUMENT_20) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_20) >= -32768 AND max(FLAG_DOCUMENT_20) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_20) >= -2147483648 AND max(FLAG_DOCUMENT_20) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_21' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_21 IS NULL) > 0 OR min(FLAG_DOCUMENT_21) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_21) >= -128 AND max(FLAG_DOCUMENT_21) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_21) >= -32768 AND max(FLAG_DOCUMENT_21) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_21) >= -2147483648 AND max(FLAG_DOCUMENT_21) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_21 IS NULL) > 0 OR min(FLAG_DOCUMENT_21) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_21) >= -128 AND max(FLAG_DOCUMENT_21) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_21) >= -32768 AND max(FLAG_DOCUMENT_21) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_21) >= -2147483648 AND max(FLAG_DOCUMENT_21) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_REQ_CREDIT_BUREAU_YEAR IS NULL) > 0 OR min(AMT_REQ_CREDIT_BUREAU_YEAR) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_REQ_CREDIT_BUREAU_YEAR) >= -3.4028234663852886e38 AND max(AMT_REQ_CREDIT_BUREAU_YEAR) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_REQ_CREDIT_BUREAU_YEAR IS NULL) > 0 OR min(AMT_REQ_CREDIT_BUREAU_YEAR) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_REQ_CREDIT_BUREAU_YEAR) >= -3.4028234663852886e38 AND max(AMT_REQ_CREDIT_BUREAU_YEAR) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM application_train
UNION ALL
SELECT 'application_test' AS table_name, 'SK_ID_CURR' AS column_name, 'bigint' AS source_type, CASE WHEN count(*) FILTER (WHERE SK_ID_CURR IS NULL) > 0 OR min(SK_ID_CURR) IS NULL THEN 'bigint' ELSE CASE WHEN min(SK_ID_CURR) >= -128 AND max(SK_ID_CURR) <= 127 THEN 'tinyint' WHEN min(SK_ID_CURR) >= -32768 AND max(SK_ID_CURR) <= 32767 THEN 'smallint' WHEN min(SK_ID_CURR) >= -2147483648 AND max(SK_ID_CURR) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE SK_ID_CURR IS NULL) > 0 OR min(SK_ID_CURR) IS NULL THEN 'bigint' ELSE CASE WHEN min(SK_ID_CURR) >= -128 AND max(SK_ID_CURR) <= 127 THEN 'tinyint' WHEN min(SK_ID_CURR) >= -32768 AND max(SK_ID_CURR) <= 32767 THEN 'smallint' WHEN min(SK_ID_CURR) >= -2147483648 AND max(SK_ID_CURR) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'bigint' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'CNT_CHILDREN' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE CNT_CHILDREN IS NULL) > 0 OR min(CNT_CHILDREN) IS NULL THEN 'int' ELSE CASE WHEN min(CNT_CHILDREN) >= -128 AND max(CNT_CHILDREN) <= 127 THEN 'tinyint' WHEN min(CNT_CHILDREN) >= -32768 AND max(CNT_CHILDREN) <= 32767 THEN 'smallint' WHEN min(CNT_CHILDREN) >= -2147483648 AND max(CNT_CHILDREN) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE CNT_CHILDREN IS NULL) > 0 OR min(CNT_CHILDREN) IS NULL THEN 'int' ELSE CASE WHEN min(CNT_CHILDREN) >= -128 AND max(CNT_CHILDREN) <= 127 THEN 'tinyint' WHEN min(CNT_CHILDREN) >= -32768 AND max(CNT_CHILDREN) <= 32767 THEN 'smallint' WHEN min(CNT_CHILDREN) >= -2147483648 AND max(CNT_CHILDREN) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_INCOME_TOTAL' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_INCOME_TOTAL IS NULL) > 0 OR min(AMT_INCOME_TOTAL) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_INCOME_TOTAL) >= -3.4028234663852886e38 AND max(AMT_INCOME_TOTAL) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_INCOME_TOTAL IS NULL) > 0 OR min(AMT_INCOME_TOTAL) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_INCOME_TOTAL) >= -3.4028234663852886e38 AND max(AMT_INCOME_TOTAL) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_CREDIT' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_CREDIT IS NULL) > 0 OR min(AMT_CREDIT) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_CREDIT) >= -3.4028234663852886e38 AND max(AMT_CREDIT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_CREDIT IS NULL) > 0 OR min(AMT_CREDIT) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_CREDIT) >= -3.4028234663852886e38 AND max(AMT_CREDIT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_ANNUITY' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_ANNUITY IS NULL) > 0 OR min(AMT_ANNUITY) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_ANNUITY) >= -3.4028234663852886e38 AND max(AMT_ANNUITY) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_ANNUITY IS NULL) > 0 OR min(AMT_ANNUITY) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_ANNUITY) >= -3.4028234663852886e38 AND max(AMT_ANNUITY) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_GOODS_PRICE' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_GOODS_PRICE IS NULL) > 0 OR min(AMT_GOODS_PRICE) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_GOODS_PRICE) >= -3.4028234663852886e38 AND max(AMT_GOODS_PRICE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_GOODS_PRICE IS NULL) > 0 OR min(AMT_GOODS_PRICE) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_GOODS_PRICE) >= -3.4028234663852886e38 AND max(AMT_GOODS_PRICE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'REGION_POPULATION_RELATIVE' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE REGION_POPULATION_RELATIVE IS NULL) > 0 OR min(REGION_POPULATION_RELATIVE) IS NULL THEN 'double' ELSE CASE WHEN min(REGION_POPULATION_RELATIVE) >= -3.4028234663852886e38 AND max(REGION_POPULATION_RELATIVE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE REGION_POPULATION_RELATIVE IS NULL) > 0 OR min(REGION_POPULATION_RELATIVE) IS NULL THEN 'double' ELSE CASE WHEN min(REGION_POPULATION_RELATIVE) >= -3.4028234663852886e38 AND max(REGION_POPULATION_RELATIVE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_BIRTH' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE DAYS_BIRTH IS NULL) > 0 OR min(DAYS_BIRTH) IS NULL THEN 'int' ELSE CASE WHEN min(DAYS_BIRTH) >= -128 AND max(DAYS_BIRTH) <= 127 THEN 'tinyint' WHEN min(DAYS_BIRTH) >= -32768 AND max(DAYS_BIRTH) <= 32767 THEN 'smallint' WHEN min(DAYS_BIRTH) >= -2147483648 AND max(DAYS_BIRTH) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE DAYS_BIRTH IS NULL) > 0 OR min(DAYS_BIRTH) IS NULL THEN 'int' ELSE CASE WHEN min(DAYS_BIRTH) >= -128 AND max(DAYS_BIRTH) <= 127 THEN 'tinyint' WHEN min(DAYS_BIRTH) >= -32768 AND max(DAYS_BIRTH) <= 32767 THEN 'smallint' WHEN min(DAYS_BIRTH) >= -2147483648 AND max(DAYS_BIRTH) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_EMPLOYED' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE DAYS_EMPLOYED IS NULL) > 0 OR min(DAYS_EMPLOYED) IS NULL THEN 'int' ELSE CASE WHEN min(DAYS_EMPLOYED) >= -128 AND max(DAYS_EMPLOYED) <= 127 THEN 'tinyint' WHEN min(DAYS_EMPLOYED) >= -32768 AND max(DAYS_EMPLOYED) <= 32767 THEN 'smallint' WHEN min(DAYS_EMPLOYED) >= -2147483648 AND max(DAYS_EMPLOYED) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE DAYS_EMPLOYED IS NULL) > 0 OR min(DAYS_EMPLOYED) IS NULL THEN 'int' ELSE CASE WHEN min(DAYS_EMPLOYED) >= -128 AND max(DAYS_EMPLOYED) <= 127 THEN 'tinyint' WHEN min(DAYS_EMPLOYED) >= -32768 AND max(DAYS_EMPLOYED) <= 32767 THEN 'smallint' WHEN min(DAYS_EMPLOYED) >= -2147483648 AND max(DAYS_EMPLOYED) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_REGISTRATION' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE DAYS_REGISTRATION IS NULL) > 0 OR min(DAYS_REGISTRATION) IS NULL THEN 'double' ELSE CASE WHEN min(DAYS_REGISTRATION) >= -3.4028234663852886e38 AND max(DAYS_REGISTRATION) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE DAYS_REGISTRATION IS NULL) > 0 OR min(DAYS_REGISTRATION) IS NULL THEN 'double' ELSE CASE WHEN min(DAYS_REGISTRATION) >= -3.4028234663852886e38 AND max(DAYS_REGISTRATION) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_ID_PUBLISH' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE DAYS_ID_PUBLISH IS NULL) > 0 OR min(DAYS_ID_PUBLISH) IS NULL THEN 'int' ELSE CASE WHEN min(DAYS_ID_PUBLISH) >= -128 AND max(DAYS_ID_PUBLISH) <= 127 THEN 'tinyint' WHEN min(DAYS_ID_PUBLISH) >= -32768 AND max(DAYS_ID_PUBLISH) <= 32767 THEN 'smallint' WHEN min(DAYS_ID_PUBLISH) >= -2147483648 AND max(DAYS_ID_PUBLISH) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE DAYS_ID_PUBLISH IS NULL) > 0 OR min(DAYS_ID_PUBLISH) IS NULL THEN 'int' ELSE CASE WHEN min(DAYS_ID_PUBLISH) >= -128 AND max(DAYS_ID_PUBLISH) <= 127 THEN 'tinyint' WHEN min(DAYS_ID_PUBLISH) >= -32768 AND max(DAYS_ID_PUBLISH) <= 32767 THEN 'smallint' WHEN min(DAYS_ID_PUBLISH) >= -2147483648 AND max(DAYS_ID_PUBLISH) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'OWN_CAR_AGE' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE OWN_CAR_AGE IS NULL) > 0 OR min(OWN_CAR_AGE) IS NULL THEN 'double' ELSE CASE WHEN min(OWN_CAR_AGE) >= -3.4028234663852886e38 AND max(OWN_CAR_AGE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE OWN_CAR_AGE IS NULL) > 0 OR min(OWN_CAR_AGE) IS NULL THEN 'double' ELSE CASE WHEN min(OWN_CAR_AGE) >= -3.4028234663852886e38 AND max(OWN_CAR_AGE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_MOBIL' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_MOBIL IS NULL) > 0 OR min(FLAG_MOBIL) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_MOBIL) >= -128 AND max(FLAG_MOBIL) <= 127 THEN 'tinyint' WHEN min(FLAG_MOBIL) >= -32768 AND max(FLAG_MOBIL) <= 32767 THEN 'smallint' WHEN min(FLAG_MOBIL) >= -2147483648 AND max(FLAG_MOBIL) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_MOBIL IS NULL) > 0 OR min(FLAG_MOBIL) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_MOBIL) >= -128 AND max(FLAG_MOBIL) <= 127 THEN 'tinyint' WHEN min(FLAG_MOBIL) >= -32768 AND max(FLAG_MOBIL) <= 32767 THEN 'smallint' WHEN min(FLAG_MOBIL) >= -2147483648 AND max(FLAG_MOBIL) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_EMP_PHONE' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_EMP_PHONE IS NULL) > 0 OR min(FLAG_EMP_PHONE) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_EMP_PHONE) >= -128 AND max(FLAG_EMP_PHONE) <= 127 THEN 'tinyint' WHEN min(FLAG_EMP_PHONE) >= -32768 AND max(FLAG_EMP_PHONE) <= 32767 THEN 'smallint' WHEN min(FLAG_EMP_PHONE) >= -2147483648 AND max(FLAG_EMP_PHONE) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_EMP_PHONE IS NULL) > 0 OR min(FLAG_EMP_PHONE) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_EMP_PHONE) >= -128 AND max(FLAG_EMP_PHONE) <= 127 THEN 'tinyint' WHEN min(FLAG_EMP_PHONE) >= -32768 AND max(FLAG_EMP_PHONE) <= 32767 THEN 'smallint' WHEN min(FLAG_EMP_PHONE) >= -2147483648 AND max(FLAG_EMP_PHONE) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_WORK_PHONE' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_WORK_PHONE IS NULL) > 0 OR min(FLAG_WORK_PHONE) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_WORK_PHONE) >= -128 AND max(FLAG_WORK_PHONE) <= 127 THEN 'tinyint' WHEN min(FLAG_WORK_PHONE) >= -32768 AND max(FLAG_WORK_PHONE) <= 32767 THEN 'smallint' WHEN min(FLAG_WORK_PHONE) >= -2147483648 AND max(FLAG_WORK_PHONE) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_WORK_PHONE IS NULL) > 0 OR min(FLAG_WORK_PHONE) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_WORK_PHONE) >= -128 AND max(FLAG_WORK_PHONE) <= 127 THEN 'tinyint' WHEN min(FLAG_WORK_PHONE) >= -32768 AND max(FLAG_WORK_PHONE) <= 32767 THEN 'smallint' WHEN min(FLAG_WORK_PHONE) >= -2147483648 AND max(FLAG_WORK_PHONE) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_PHONE' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_PHONE IS NULL) > 0 OR min(FLAG_PHONE) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_PHONE) >= -128 AND max(FLAG_PHONE) <= 127 THEN 'tinyint' WHEN min(FLAG_PHONE) >= -32768 AND max(FLAG_PHONE) <= 32767 THEN 'smallint' WHEN min(FLAG_PHONE) >= -2147483648 AND max(FLAG_PHONE) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_PHONE IS NULL) > 0 OR min(FLAG_PHONE) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_PHONE) >= -128 AND max(FLAG_PHONE) <= 127 THEN 'tinyint' WHEN min(FLAG_PHONE) >= -32768 AND max(FLAG_PHONE) <= 32767 THEN 'smallint' WHEN min(FLAG_PHONE) >= -2147483648 AND max(FLAG_PHONE) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_EMAIL' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_EMAIL IS NULL) > 0 OR min(FLAG_EMAIL) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_EMAIL) >= -128 AND max(FLAG_EMAIL) <= 127 THEN 'tinyint' WHEN min(FLAG_EMAIL) >= -32768 AND max(FLAG_EMAIL) <= 32767 THEN 'smallint' WHEN min(FLAG_EMAIL) >= -2147483648 AND max(FLAG_EMAIL) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_EMAIL IS NULL) > 0 OR min(FLAG_EMAIL) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_EMAIL) >= -128 AND max(FLAG_EMAIL) <= 127 THEN 'tinyint' WHEN min(FLAG_EMAIL) >= -32768 AND max(FLAG_EMAIL) <= 32767 THEN 'smallint' WHEN min(FLAG_EMAIL) >= -2147483648 AND max(FLAG_EMAIL) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'CNT_FAM_MEMBERS' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE CNT_FAM_MEMBERS IS NULL) > 0 OR min(CNT_FAM_MEMBERS) IS NULL THEN 'double' ELSE CASE WHEN min(CNT_FAM_MEMBERS) >= -3.4028234663852886e38 AND max(CNT_FAM_MEMBERS) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE CNT_FAM_MEMBERS IS NULL) > 0 OR min(CNT_FAM_MEMBERS) IS NULL THEN 'double' ELSE CASE WHEN min(CNT_FAM_MEMBERS) >= -3.4028234663852886e38 AND max(CNT_FAM_MEMBERS) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'REGION_RATING_CLIENT' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE REGION_RATING_CLIENT IS NULL) > 0 OR min(REGION_RATING_CLIENT) IS NULL THEN 'int' ELSE CASE WHEN min(REGION_RATING_CLIENT) >= -128 AND max(REGION_RATING_CLIENT) <= 127 THEN 'tinyint' WHEN min(REGION_RATING_CLIENT) >= -32768 AND max(REGION_RATING_CLIENT) <= 32767 THEN 'smallint' WHEN min(REGION_RATING_CLIENT) >= -2147483648 AND max(REGION_RATING_CLIENT) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE REGION_RATING_CLIENT IS NULL) > 0 OR min(REGION_RATING_CLIENT) IS NULL THEN 'int' ELSE CASE WHEN min(REGION_RATING_CLIENT) >= -128 AND max(REGION_RATING_CLIENT) <= 127 THEN 'tinyint' WHEN min(REGION_RATING_CLIENT) >= -32768 AND max(REGION_RATING_CLIENT) <= 32767 THEN 'smallint' WHEN min(REGION_RATING_CLIENT) >= -2147483648 AND max(REGION_RATING_CLIENT) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'HOUR_APPR_PROCESS_START' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE HOUR_APPR_PROCESS_START IS NULL) > 0 OR min(HOUR_APPR_PROCESS_START) IS NULL THEN 'int' ELSE CASE WHEN min(HOUR_APPR_PROCESS_START) >= -128 AND max(HOUR_APPR_PROCESS_START) <= 127 THEN 'tinyint' WHEN min(HOUR_APPR_PROCESS_START) >= -32768 AND max(HOUR_APPR_PROCESS_START) <= 32767 THEN 'smallint' WHEN min(HOUR_APPR_PROCESS_START) >= -2147483648 AND max(HOUR_APPR_PROCESS_START) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE HOUR_APPR_PROCESS_START IS NULL) > 0 OR min(HOUR_APPR_PROCESS_START) IS NULL THEN 'int' ELSE CASE WHEN min(HOUR_APPR_PROCESS_START) >= -128 AND max(HOUR_APPR_PROCESS_START) <= 127 THEN 'tinyint' WHEN min(HOUR_APPR_PROCESS_START) >= -32768 AND max(HOUR_APPR_PROCESS_START) <= 32767 THEN 'smallint' WHEN min(HOUR_APPR_PROCESS_START) >= -2147483648 AND max(HOUR_APPR_PROCESS_START) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'REG_CITY_NOT_WORK_CITY' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE REG_CITY_NOT_WORK_CITY IS NULL) > 0 OR min(REG_CITY_NOT_WORK_CITY) IS NULL THEN 'int' ELSE CASE WHEN min(REG_CITY_NOT_WORK_CITY) >= -128 AND max(REG_CITY_NOT_WORK_CITY) <= 127 THEN 'tinyint' WHEN min(REG_CITY_NOT_WORK_CITY) >= -32768 AND max(REG_CITY_NOT_WORK_CITY) <= 32767 THEN 'smallint' WHEN min(REG_CITY_NOT_WORK_CITY) >= -2147483648 AND max(REG_CITY_NOT_WORK_CITY) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE REG_CITY_NOT_WORK_CITY IS NULL) > 0 OR min(REG_CITY_NOT_WORK_CITY) IS NULL THEN 'int' ELSE CASE WHEN min(REG_CITY_NOT_WORK_CITY) >= -128 AND max(REG_CITY_NOT_WORK_CITY) <= 127 THEN 'tinyint' WHEN min(REG_CITY_NOT_WORK_CITY) >= -32768 AND max(REG_CITY_NOT_WORK_CITY) <= 32767 THEN 'smallint' WHEN min(REG_CITY_NOT_WORK_CITY) >= -2147483648 AND max(REG_CITY_NOT_WORK_CITY) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'EXT_SOURCE_1' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE EXT_SOURCE_1 IS NULL) > 0 OR min(EXT_SOURCE_1) IS NULL THEN 'double' ELSE CASE WHEN min(EXT_SOURCE_1) >= -3.4028234663852886e38 AND max(EXT_SOURCE_1) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE EXT_SOURCE_1 IS NULL) > 0 OR min(EXT_SOURCE_1) IS NULL THEN 'double' ELSE CASE WHEN min(EXT_SOURCE_1) >= -3.4028234663852886e38 AND max(EXT_SOURCE_1) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'EXT_SOURCE_2' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE EXT_SOURCE_2 IS NULL) > 0 OR min(EXT_SOURCE_2) IS NULL THEN 'double' ELSE CASE WHEN min(EXT_SOURCE_2) >= -3.4028234663852886e38 AND max(EXT_SOURCE_2) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE EXT_SOURCE_2 IS NULL) > 0 OR min(EXT_SOURCE_2) IS NULL THEN 'double' ELSE CASE WHEN min(EXT_SOURCE_2) >= -3.4028234663852886e38 AND max(EXT_SOURCE_2) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'EXT_SOURCE_3' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE EXT_SOURCE_3 IS NULL) > 0 OR min(EXT_SOURCE_3) IS NULL THEN 'double' ELSE CASE WHEN min(EXT_SOURCE_3) >= -3.4028234663852886e38 AND max(EXT_SOURCE_3) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE EXT_SOURCE_3 IS NULL) > 0 OR min(EXT_SOURCE_3) IS NULL THEN 'double' ELSE CASE WHEN min(EXT_SOURCE_3) >= -3.4028234663852886e38 AND max(EXT_SOURCE_3) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_LAST_PHONE_CHANGE' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE DAYS_LAST_PHONE_CHANGE IS NULL) > 0 OR min(DAYS_LAST_PHONE_CHANGE) IS NULL THEN 'double' ELSE CASE WHEN min(DAYS_LAST_PHONE_CHANGE) >= -3.4028234663852886e38 AND max(DAYS_LAST_PHONE_CHANGE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE DAYS_LAST_PHONE_CHANGE IS NULL) > 0 OR min(DAYS_LAST_PHONE_CHANGE) IS NULL THEN 'double' ELSE CASE WHEN min(DAYS_LAST_PHONE_CHANGE) >= -3.4028234663852886e38 AND max(DAYS_LAST_PHONE_CHANGE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_2' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_2 IS NULL) > 0 OR min(FLAG_DOCUMENT_2) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_2) >= -128 AND max(FLAG_DOCUMENT_2) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_2) >= -32768 AND max(FLAG_DOCUMENT_2) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_2) >= -2147483648 AND max(FLAG_DOCUMENT_2) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_2 IS NULL) > 0 OR min(FLAG_DOCUMENT_2) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_2) >= -128 AND max(FLAG_DOCUMENT_2) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_2) >= -32768 AND max(FLAG_DOCUMENT_2) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_2) >= -2147483648 AND max(FLAG_DOCUMENT_2) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_3' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_3 IS NULL) > 0 OR min(FLAG_DOCUMENT_3) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_3) >= -128 AND max(FLAG_DOCUMENT_3) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_3) >= -32768 AND max(FLAG_DOCUMENT_3) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_3) >= -2147483648 AND max(FLAG_DOCUMENT_3) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_3 IS NULL) > 0 OR min(FLAG_DOCUMENT_3) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_3) >= -128 AND max(FLAG_DOCUMENT_3) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_3) >= -32768 AND max(FLAG_DOCUMENT_3) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_3) >= -2147483648 AND max(FLAG_DOCUMENT_3) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_4' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_4 IS NULL) > 0 OR min(FLAG_DOCUMENT_4) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_4) >= -128 AND max(FLAG_DOCUMENT_4) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_4) >= -32768 AND max(FLAG_DOCUMENT_4) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_4) >= -2147483648 AND max(FLAG_DOCUMENT_4) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_4 IS NULL) > 0 OR min(FLAG_DOCUMENT_4) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_4) >= -128 AND max(FLAG_DOCUMENT_4) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_4) >= -32768 AND max(FLAG_DOCUMENT_4) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_4) >= -2147483648 AND max(FLAG_DOCUMENT_4) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_5' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_5 IS NULL) > 0 OR min(FLAG_DOCUMENT_5) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_5) >= -128 AND max(FLAG_DOCUMENT_5) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_5) >= -32768 AND max(FLAG_DOCUMENT_5) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_5) >= -2147483648 AND max(FLAG_DOCUMENT_5) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_5 IS NULL) > 0 OR min(FLAG_DOCUMENT_5) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_5) >= -128 AND max(FLAG_DOCUMENT_5) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_5) >= -32768 AND max(FLAG_DOCUMENT_5) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_5) >= -2147483648 AND max(FLAG_DOCUMENT_5) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_6' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_6 IS NULL) > 0 OR min(FLAG_DOCUMENT_6) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_6) >= -128 AND max(FLAG_DOCUMENT_6) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_6) >= -32768 AND max(FLAG_DOCUMENT_6) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_6) >= -2147483648 AND max(FLAG_DOCUMENT_6) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_6 IS NULL) > 0 OR min(FLAG_DOCUMENT_6) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_6) >= -128 AND max(FLAG_DOCUMENT_6) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_6) >= -32768 AND max(FLAG_DOCUMENT_6) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_6) >= -2147483648 AND max(FLAG_DOCUMENT_6) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_7' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_7 IS NULL) > 0 OR min(FLAG_DOCUMENT_7) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_7) >= -128 AND max(FLAG_DOCUMENT_7) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_7) >= -32768 AND max(FLAG_DOCUMENT_7) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_7) >= -2147483648 AND max(FLAG_DOCUMENT_7) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_7 IS NULL) > 0 OR min(FLAG_DOCUMENT_7) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_7) >= -128 AND max(FLAG_DOCUMENT_7) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_7) >= -32768 AND max(FLAG_DOCUMENT_7) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_7) >= -2147483648 AND max(FLAG_DOCUMENT_7) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_8' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_8 IS NULL) > 0 OR min(FLAG_DOCUMENT_8) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_8) >= -128 AND max(FLAG_DOCUMENT_8) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_8) >= -32768 AND max(FLAG_DOCUMENT_8) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_8) >= -2147483648 AND max(FLAG_DOCUMENT_8) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_8 IS NULL) > 0 OR min(FLAG_DOCUMENT_8) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_8) >= -128 AND max(FLAG_DOCUMENT_8) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_8) >= -32768 AND max(FLAG_DOCUMENT_8) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_8) >= -2147483648 AND max(FLAG_DOCUMENT_8) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_9' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_9 IS NULL) > 0 OR min(FLAG_DOCUMENT_9) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_9) >= -128 AND max(FLAG_DOCUMENT_9) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_9) >= -32768 AND max(FLAG_DOCUMENT_9) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_9) >= -2147483648 AND max(FLAG_DOCUMENT_9) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_9 IS NULL) > 0 OR min(FLAG_DOCUMENT_9) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_9) >= -128 AND max(FLAG_DOCUMENT_9) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_9) >= -32768 AND max(FLAG_DOCUMENT_9) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_9) >= -2147483648 AND max(FLAG_DOCUMENT_9) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_10' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_10 IS NULL) > 0 OR min(FLAG_DOCUMENT_10) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_10) >= -128 AND max(FLAG_DOCUMENT_10) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_10) >= -32768 AND max(FLAG_DOCUMENT_10) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_10) >= -2147483648 AND max(FLAG_DOCUMENT_10) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_10 IS NULL) > 0 OR min(FLAG_DOCUMENT_10) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_10) >= -128 AND max(FLAG_DOCUMENT_10) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_10) >= -32768 AND max(FLAG_DOCUMENT_10) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_10) >= -2147483648 AND max(FLAG_DOCUMENT_10) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_11' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_11 IS NULL) > 0 OR min(FLAG_DOCUMENT_11) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_11) >= -128 AND max(FLAG_DOCUMENT_11) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_11) >= -32768 AND max(FLAG_DOCUMENT_11) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_11) >= -2147483648 AND max(FLAG_DOCUMENT_11) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_11 IS NULL) > 0 OR min(FLAG_DOCUMENT_11) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_11) >= -128 AND max(FLAG_DOCUMENT_11) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_11) >= -32768 AND max(FLAG_DOCUMENT_11) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_11) >= -2147483648 AND max(FLAG_DOCUMENT_11) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_12' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_12 IS NULL) > 0 OR min(FLAG_DOCUMENT_12) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_12) >= -128 AND max(FLAG_DOCUMENT_12) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_12) >= -32768 AND max(FLAG_DOCUMENT_12) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_12) >= -2147483648 AND max(FLAG_DOCUMENT_12) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_12 IS NULL) > 0 OR min(FLAG_DOCUMENT_12) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_12) >= -128 AND max(FLAG_DOCUMENT_12) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_12) >= -32768 AND max(FLAG_DOCUMENT_12) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_12) >= -2147483648 AND max(FLAG_DOCUMENT_12) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_13' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_13 IS NULL) > 0 OR min(FLAG_DOCUMENT_13) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_13) >= -128 AND max(FLAG_DOCUMENT_13) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_13) >= -32768 AND max(FLAG_DOCUMENT_13) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_13) >= -2147483648 AND max(FLAG_DOCUMENT_13) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_13 IS NULL) > 0 OR min(FLAG_DOCUMENT_13) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_13) >= -128 AND max(FLAG_DOCUMENT_13) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_13) >= -32768 AND max(FLAG_DOCUMENT_13) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_13) >= -2147483648 AND max(FLAG_DOCUMENT_13) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_14' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_14 IS NULL) > 0 OR min(FLAG_DOCUMENT_14) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_14) >= -128 AND max(FLAG_DOCUMENT_14) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_14) >= -32768 AND max(FLAG_DOCUMENT_14) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_14) >= -2147483648 AND max(FLAG_DOCUMENT_14) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_14 IS NULL) > 0 OR min(FLAG_DOCUMENT_14) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_14) >= -128 AND max(FLAG_DOCUMENT_14) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_14) >= -32768 AND max(FLAG_DOCUMENT_14) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_14) >= -2147483648 AND max(FLAG_DOCUMENT_14) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_15' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_15 IS NULL) > 0 OR min(FLAG_DOCUMENT_15) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_15) >= -128 AND max(FLAG_DOCUMENT_15) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_15) >= -32768 AND max(FLAG_DOCUMENT_15) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_15) >= -2147483648 AND max(FLAG_DOCUMENT_15) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_15 IS NULL) > 0 OR min(FLAG_DOCUMENT_15) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_15) >= -128 AND max(FLAG_DOCUMENT_15) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_15) >= -32768 AND max(FLAG_DOCUMENT_15) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_15) >= -2147483648 AND max(FLAG_DOCUMENT_15) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_16' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_16 IS NULL) > 0 OR min(FLAG_DOCUMENT_16) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_16) >= -128 AND max(FLAG_DOCUMENT_16) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_16) >= -32768 AND max(FLAG_DOCUMENT_16) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_16) >= -2147483648 AND max(FLAG_DOCUMENT_16) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_16 IS NULL) > 0 OR min(FLAG_DOCUMENT_16) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_16) >= -128 AND max(FLAG_DOCUMENT_16) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_16) >= -32768 AND max(FLAG_DOCUMENT_16) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_16) >= -2147483648 AND max(FLAG_DOCUMENT_16) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_17' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_17 IS NULL) > 0 OR min(FLAG_DOCUMENT_17) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_17) >= -128 AND max(FLAG_DOCUMENT_17) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_17) >= -32768 AND max(FLAG_DOCUMENT_17) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_17) >= -2147483648 AND max(FLAG_DOCUMENT_17) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_17 IS NULL) > 0 OR min(FLAG_DOCUMENT_17) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_17) >= -128 AND max(FLAG_DOCUMENT_17) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_17) >= -32768 AND max(FLAG_DOCUMENT_17) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_17) >= -2147483648 AND max(FLAG_DOCUMENT_17) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_18' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_18 IS NULL) > 0 OR min(FLAG_DOCUMENT_18) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_18) >= -128 AND max(FLAG_DOCUMENT_18) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_18) >= -32768 AND max(FLAG_DOCUMENT_18) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_18) >= -2147483648 AND max(FLAG_DOCUMENT_18) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_18 IS NULL) > 0 OR min(FLAG_DOCUMENT_18) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_18) >= -128 AND max(FLAG_DOCUMENT_18) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_18) >= -32768 AND max(FLAG_DOCUMENT_18) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_18) >= -2147483648 AND max(FLAG_DOCUMENT_18) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_19' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_19 IS NULL) > 0 OR min(FLAG_DOCUMENT_19) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_19) >= -128 AND max(FLAG_DOCUMENT_19) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_19) >= -32768 AND max(FLAG_DOCUMENT_19) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_19) >= -2147483648 AND max(FLAG_DOCUMENT_19) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_19 IS NULL) > 0 OR min(FLAG_DOCUMENT_19) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_19) >= -128 AND max(FLAG_DOCUMENT_19) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_19) >= -32768 AND max(FLAG_DOCUMENT_19) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_19) >= -2147483648 AND max(FLAG_DOCUMENT_19) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_20' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_20 IS NULL) > 0 OR min(FLAG_DOCUMENT_20) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_20) >= -128 AND max(FLAG_DOCUMENT_20) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_20) >= -32768 AND max(FLAG_DOCUMENT_20) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_20) >= -2147483648 AND max(FLAG_DOCUMENT_20) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_20 IS NULL) > 0 OR min(FLAG_DOCUMENT_20) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_20) >= -128 AND max(FLAG_DOCUMENT_20) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_20) >= -32768 AND max(FLAG_DOCUMENT_20) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_20) >= -2147483648 AND max(FLAG_DOCUMENT_20) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_21' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_21 IS NULL) > 0 OR min(FLAG_DOCUMENT_21) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_21) >= -128 AND max(FLAG_DOCUMENT_21) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_21) >= -32768 AND max(FLAG_DOCUMENT_21) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_21) >= -2147483648 AND max(FLAG_DOCUMENT_21) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE FLAG_DOCUMENT_21 IS NULL) > 0 OR min(FLAG_DOCUMENT_21) IS NULL THEN 'int' ELSE CASE WHEN min(FLAG_DOCUMENT_21) >= -128 AND max(FLAG_DOCUMENT_21) <= 127 THEN 'tinyint' WHEN min(FLAG_DOCUMENT_21) >= -32768 AND max(FLAG_DOCUMENT_21) <= 32767 THEN 'smallint' WHEN min(FLAG_DOCUMENT_21) >= -2147483648 AND max(FLAG_DOCUMENT_21) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_REQ_CREDIT_BUREAU_YEAR IS NULL) > 0 OR min(AMT_REQ_CREDIT_BUREAU_YEAR) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_REQ_CREDIT_BUREAU_YEAR) >= -3.4028234663852886e38 AND max(AMT_REQ_CREDIT_BUREAU_YEAR) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_REQ_CREDIT_BUREAU_YEAR IS NULL) > 0 OR min(AMT_REQ_CREDIT_BUREAU_YEAR) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_REQ_CREDIT_BUREAU_YEAR) >= -3.4028234663852886e38 AND max(AMT_REQ_CREDIT_BUREAU_YEAR) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM application_test
UNION ALL
SELECT 'sample_submission' AS table_name, 'SK_ID_CURR' AS column_name, 'bigint' AS source_type, CASE WHEN count(*) FILTER (WHERE SK_ID_CURR IS NULL) > 0 OR min(SK_ID_CURR) IS NULL THEN 'bigint' ELSE CASE WHEN min(SK_ID_CURR) >= -128 AND max(SK_ID_CURR) <= 127 THEN 'tinyint' WHEN min(SK_ID_CURR) >= -32768 AND max(SK_ID_CURR) <= 32767 THEN 'smallint' WHEN min(SK_ID_CURR) >= -2147483648 AND max(SK_ID_CURR) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE SK_ID_CURR IS NULL) > 0 OR min(SK_ID_CURR) IS NULL THEN 'bigint' ELSE CASE WHEN min(SK_ID_CURR) >= -128 AND max(SK_ID_CURR) <= 127 THEN 'tinyint' WHEN min(SK_ID_CURR) >= -32768 AND max(SK_ID_CURR) <= 32767 THEN 'smallint' WHEN min(SK_ID_CURR) >= -2147483648 AND max(SK_ID_CURR) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'bigint' AS narrowed FROM sample_submission
UNION ALL
SELECT 'sample_submission' AS table_name, 'TARGET' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE TARGET IS NULL) > 0 OR min(TARGET) IS NULL THEN 'double' ELSE CASE WHEN min(TARGET) >= -3.4028234663852886e38 AND max(TARGET) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE TARGET IS NULL) > 0 OR min(TARGET) IS NULL THEN 'double' ELSE CASE WHEN min(TARGET) >= -3.4028234663852886e38 AND max(TARGET) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM sample_submission
UNION ALL
SELECT 'bureau' AS table_name, 'SK_ID_BUREAU' AS column_name, 'bigint' AS source_type, CASE WHEN count(*) FILTER (WHERE SK_ID_BUREAU IS NULL) > 0 OR min(SK_ID_BUREAU) IS NULL THEN 'bigint' ELSE CASE WHEN min(SK_ID_BUREAU) >= -128 AND max(SK_ID_BUREAU) <= 127 THEN 'tinyint' WHEN min(SK_ID_BUREAU) >= -32768 AND max(SK_ID_BUREAU) <= 32767 THEN 'smallint' WHEN min(SK_ID_BUREAU) >= -2147483648 AND max(SK_ID_BUREAU) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE SK_ID_BUREAU IS NULL) > 0 OR min(SK_ID_BUREAU) IS NULL THEN 'bigint' ELSE CASE WHEN min(SK_ID_BUREAU) >= -128 AND max(SK_ID_BUREAU) <= 127 THEN 'tinyint' WHEN min(SK_ID_BUREAU) >= -32768 AND max(SK_ID_BUREAU) <= 32767 THEN 'smallint' WHEN min(SK_ID_BUREAU) >= -2147483648 AND max(SK_ID_BUREAU) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'bigint' AS narrowed FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'SK_ID_CURR' AS column_name, 'bigint' AS source_type, CASE WHEN count(*) FILTER (WHERE SK_ID_CURR IS NULL) > 0 OR min(SK_ID_CURR) IS NULL THEN 'bigint' ELSE CASE WHEN min(SK_ID_CURR) >= -128 AND max(SK_ID_CURR) <= 127 THEN 'tinyint' WHEN min(SK_ID_CURR) >= -32768 AND max(SK_ID_CURR) <= 32767 THEN 'smallint' WHEN min(SK_ID_CURR) >= -2147483648 AND max(SK_ID_CURR) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE SK_ID_CURR IS NULL) > 0 OR min(SK_ID_CURR) IS NULL THEN 'bigint' ELSE CASE WHEN min(SK_ID_CURR) >= -128 AND max(SK_ID_CURR) <= 127 THEN 'tinyint' WHEN min(SK_ID_CURR) >= -32768 AND max(SK_ID_CURR) <= 32767 THEN 'smallint' WHEN min(SK_ID_CURR) >= -2147483648 AND max(SK_ID_CURR) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'bigint' AS narrowed FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_CREDIT' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE DAYS_CREDIT IS NULL) > 0 OR min(DAYS_CREDIT) IS NULL THEN 'int' ELSE CASE WHEN min(DAYS_CREDIT) >= -128 AND max(DAYS_CREDIT) <= 127 THEN 'tinyint' WHEN min(DAYS_CREDIT) >= -32768 AND max(DAYS_CREDIT) <= 32767 THEN 'smallint' WHEN min(DAYS_CREDIT) >= -2147483648 AND max(DAYS_CREDIT) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE DAYS_CREDIT IS NULL) > 0 OR min(DAYS_CREDIT) IS NULL THEN 'int' ELSE CASE WHEN min(DAYS_CREDIT) >= -128 AND max(DAYS_CREDIT) <= 127 THEN 'tinyint' WHEN min(DAYS_CREDIT) >= -32768 AND max(DAYS_CREDIT) <= 32767 THEN 'smallint' WHEN min(DAYS_CREDIT) >= -2147483648 AND max(DAYS_CREDIT) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_DAY_OVERDUE' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE CREDIT_DAY_OVERDUE IS NULL) > 0 OR min(CREDIT_DAY_OVERDUE) IS NULL THEN 'int' ELSE CASE WHEN min(CREDIT_DAY_OVERDUE) >= -128 AND max(CREDIT_DAY_OVERDUE) <= 127 THEN 'tinyint' WHEN min(CREDIT_DAY_OVERDUE) >= -32768 AND max(CREDIT_DAY_OVERDUE) <= 32767 THEN 'smallint' WHEN min(CREDIT_DAY_OVERDUE) >= -2147483648 AND max(CREDIT_DAY_OVERDUE) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE CREDIT_DAY_OVERDUE IS NULL) > 0 OR min(CREDIT_DAY_OVERDUE) IS NULL THEN 'int' ELSE CASE WHEN min(CREDIT_DAY_OVERDUE) >= -128 AND max(CREDIT_DAY_OVERDUE) <= 127 THEN 'tinyint' WHEN min(CREDIT_DAY_OVERDUE) >= -32768 AND max(CREDIT_DAY_OVERDUE) <= 32767 THEN 'smallint' WHEN min(CREDIT_DAY_OVERDUE) >= -2147483648 AND max(CREDIT_DAY_OVERDUE) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_CREDIT_ENDDATE' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE DAYS_CREDIT_ENDDATE IS NULL) > 0 OR min(DAYS_CREDIT_ENDDATE) IS NULL THEN 'double' ELSE CASE WHEN min(DAYS_CREDIT_ENDDATE) >= -3.4028234663852886e38 AND max(DAYS_CREDIT_ENDDATE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE DAYS_CREDIT_ENDDATE IS NULL) > 0 OR min(DAYS_CREDIT_ENDDATE) IS NULL THEN 'double' ELSE CASE WHEN min(DAYS_CREDIT_ENDDATE) >= -3.4028234663852886e38 AND max(DAYS_CREDIT_ENDDATE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_ENDDATE_FACT' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE DAYS_ENDDATE_FACT IS NULL) > 0 OR min(DAYS_ENDDATE_FACT) IS NULL THEN 'double' ELSE CASE WHEN min(DAYS_ENDDATE_FACT) >= -3.4028234663852886e38 AND max(DAYS_ENDDATE_FACT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE DAYS_ENDDATE_FACT IS NULL) > 0 OR min(DAYS_ENDDATE_FACT) IS NULL THEN 'double' ELSE CASE WHEN min(DAYS_ENDDATE_FACT) >= -3.4028234663852886e38 AND max(DAYS_ENDDATE_FACT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_MAX_OVERDUE' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_CREDIT_MAX_OVERDUE IS NULL) > 0 OR min(AMT_CREDIT_MAX_OVERDUE) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_CREDIT_MAX_OVERDUE) >= -3.4028234663852886e38 AND max(AMT_CREDIT_MAX_OVERDUE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_CREDIT_MAX_OVERDUE IS NULL) > 0 OR min(AMT_CREDIT_MAX_OVERDUE) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_CREDIT_MAX_OVERDUE) >= -3.4028234663852886e38 AND max(AMT_CREDIT_MAX_OVERDUE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CNT_CREDIT_PROLONG' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE CNT_CREDIT_PROLONG IS NULL) > 0 OR min(CNT_CREDIT_PROLONG) IS NULL THEN 'int' ELSE CASE WHEN min(CNT_CREDIT_PROLONG) >= -128 AND max(CNT_CREDIT_PROLONG) <= 127 THEN 'tinyint' WHEN min(CNT_CREDIT_PROLONG) >= -32768 AND max(CNT_CREDIT_PROLONG) <= 32767 THEN 'smallint' WHEN min(CNT_CREDIT_PROLONG) >= -2147483648 AND max(CNT_CREDIT_PROLONG) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE CNT_CREDIT_PROLONG IS NULL) > 0 OR min(CNT_CREDIT_PROLONG) IS NULL THEN 'int' ELSE CASE WHEN min(CNT_CREDIT_PROLONG) >= -128 AND max(CNT_CREDIT_PROLONG) <= 127 THEN 'tinyint' WHEN min(CNT_CREDIT_PROLONG) >= -32768 AND max(CNT_CREDIT_PROLONG) <= 32767 THEN 'smallint' WHEN min(CNT_CREDIT_PROLONG) >= -2147483648 AND max(CNT_CREDIT_PROLONG) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_CREDIT_SUM IS NULL) > 0 OR min(AMT_CREDIT_SUM) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_CREDIT_SUM) >= -3.4028234663852886e38 AND max(AMT_CREDIT_SUM) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_CREDIT_SUM IS NULL) > 0 OR min(AMT_CREDIT_SUM) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_CREDIT_SUM) >= -3.4028234663852886e38 AND max(AMT_CREDIT_SUM) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM_DEBT' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_CREDIT_SUM_DEBT IS NULL) > 0 OR min(AMT_CREDIT_SUM_DEBT) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_CREDIT_SUM_DEBT) >= -3.4028234663852886e38 AND max(AMT_CREDIT_SUM_DEBT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_CREDIT_SUM_DEBT IS NULL) > 0 OR min(AMT_CREDIT_SUM_DEBT) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_CREDIT_SUM_DEBT) >= -3.4028234663852886e38 AND max(AMT_CREDIT_SUM_DEBT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM_LIMIT' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_CREDIT_SUM_LIMIT IS NULL) > 0 OR min(AMT_CREDIT_SUM_LIMIT) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_CREDIT_SUM_LIMIT) >= -3.4028234663852886e38 AND max(AMT_CREDIT_SUM_LIMIT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_CREDIT_SUM_LIMIT IS NULL) > 0 OR min(AMT_CREDIT_SUM_LIMIT) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_CREDIT_SUM_LIMIT) >= -3.4028234663852886e38 AND max(AMT_CREDIT_SUM_LIMIT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM_OVERDUE' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_CREDIT_SUM_OVERDUE IS NULL) > 0 OR min(AMT_CREDIT_SUM_OVERDUE) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_CREDIT_SUM_OVERDUE) >= -3.4028234663852886e38 AND max(AMT_CREDIT_SUM_OVERDUE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_CREDIT_SUM_OVERDUE IS NULL) > 0 OR min(AMT_CREDIT_SUM_OVERDUE) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_CREDIT_SUM_OVERDUE) >= -3.4028234663852886e38 AND max(AMT_CREDIT_SUM_OVERDUE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_CREDIT_UPDATE' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE DAYS_CREDIT_UPDATE IS NULL) > 0 OR min(DAYS_CREDIT_UPDATE) IS NULL THEN 'int' ELSE CASE WHEN min(DAYS_CREDIT_UPDATE) >= -128 AND max(DAYS_CREDIT_UPDATE) <= 127 THEN 'tinyint' WHEN min(DAYS_CREDIT_UPDATE) >= -32768 AND max(DAYS_CREDIT_UPDATE) <= 32767 THEN 'smallint' WHEN min(DAYS_CREDIT_UPDATE) >= -2147483648 AND max(DAYS_CREDIT_UPDATE) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE DAYS_CREDIT_UPDATE IS NULL) > 0 OR min(DAYS_CREDIT_UPDATE) IS NULL THEN 'int' ELSE CASE WHEN min(DAYS_CREDIT_UPDATE) >= -128 AND max(DAYS_CREDIT_UPDATE) <= 127 THEN 'tinyint' WHEN min(DAYS_CREDIT_UPDATE) >= -32768 AND max(DAYS_CREDIT_UPDATE) <= 32767 THEN 'smallint' WHEN min(DAYS_CREDIT_UPDATE) >= -2147483648 AND max(DAYS_CREDIT_UPDATE) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_ANNUITY' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_ANNUITY IS NULL) > 0 OR min(AMT_ANNUITY) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_ANNUITY) >= -3.4028234663852886e38 AND max(AMT_ANNUITY) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_ANNUITY IS NULL) > 0 OR min(AMT_ANNUITY) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_ANNUITY) >= -3.4028234663852886e38 AND max(AMT_ANNUITY) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM bureau
UNION ALL
SELECT 'bureau_balance' AS table_name, 'SK_ID_BUREAU' AS column_name, 'bigint' AS source_type, CASE WHEN count(*) FILTER (WHERE SK_ID_BUREAU IS NULL) > 0 OR min(SK_ID_BUREAU) IS NULL THEN 'bigint' ELSE CASE WHEN min(SK_ID_BUREAU) >= -128 AND max(SK_ID_BUREAU) <= 127 THEN 'tinyint' WHEN min(SK_ID_BUREAU) >= -32768 AND max(SK_ID_BUREAU) <= 32767 THEN 'smallint' WHEN min(SK_ID_BUREAU) >= -2147483648 AND max(SK_ID_BUREAU) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE SK_ID_BUREAU IS NULL) > 0 OR min(SK_ID_BUREAU) IS NULL THEN 'bigint' ELSE CASE WHEN min(SK_ID_BUREAU) >= -128 AND max(SK_ID_BUREAU) <= 127 THEN 'tinyint' WHEN min(SK_ID_BUREAU) >= -32768 AND max(SK_ID_BUREAU) <= 32767 THEN 'smallint' WHEN min(SK_ID_BUREAU) >= -2147483648 AND max(SK_ID_BUREAU) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'bigint' AS narrowed FROM bureau_balance
UNION ALL
SELECT 'bureau_balance' AS table_name, 'MONTHS_BALANCE' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE MONTHS_BALANCE IS NULL) > 0 OR min(MONTHS_BALANCE) IS NULL THEN 'int' ELSE CASE WHEN min(MONTHS_BALANCE) >= -128 AND max(MONTHS_BALANCE) <= 127 THEN 'tinyint' WHEN min(MONTHS_BALANCE) >= -32768 AND max(MONTHS_BALANCE) <= 32767 THEN 'smallint' WHEN min(MONTHS_BALANCE) >= -2147483648 AND max(MONTHS_BALANCE) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE MONTHS_BALANCE IS NULL) > 0 OR min(MONTHS_BALANCE) IS NULL THEN 'int' ELSE CASE WHEN min(MONTHS_BALANCE) >= -128 AND max(MONTHS_BALANCE) <= 127 THEN 'tinyint' WHEN min(MONTHS_BALANCE) >= -32768 AND max(MONTHS_BALANCE) <= 32767 THEN 'smallint' WHEN min(MONTHS_BALANCE) >= -2147483648 AND max(MONTHS_BALANCE) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM bureau_balance
UNION ALL
SELECT 'previous_application' AS table_name, 'SK_ID_PREV' AS column_name, 'bigint' AS source_type, CASE WHEN count(*) FILTER (WHERE SK_ID_PREV IS NULL) > 0 OR min(SK_ID_PREV) IS NULL THEN 'bigint' ELSE CASE WHEN min(SK_ID_PREV) >= -128 AND max(SK_ID_PREV) <= 127 THEN 'tinyint' WHEN min(SK_ID_PREV) >= -32768 AND max(SK_ID_PREV) <= 32767 THEN 'smallint' WHEN min(SK_ID_PREV) >= -2147483648 AND max(SK_ID_PREV) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE SK_ID_PREV IS NULL) > 0 OR min(SK_ID_PREV) IS NULL THEN 'bigint' ELSE CASE WHEN min(SK_ID_PREV) >= -128 AND max(SK_ID_PREV) <= 127 THEN 'tinyint' WHEN min(SK_ID_PREV) >= -32768 AND max(SK_ID_PREV) <= 32767 THEN 'smallint' WHEN min(SK_ID_PREV) >= -2147483648 AND max(SK_ID_PREV) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'bigint' AS narrowed FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'SK_ID_CURR' AS column_name, 'bigint' AS source_type, CASE WHEN count(*) FILTER (WHERE SK_ID_CURR IS NULL) > 0 OR min(SK_ID_CURR) IS NULL THEN 'bigint' ELSE CASE WHEN min(SK_ID_CURR) >= -128 AND max(SK_ID_CURR) <= 127 THEN 'tinyint' WHEN min(SK_ID_CURR) >= -32768 AND max(SK_ID_CURR) <= 32767 THEN 'smallint' WHEN min(SK_ID_CURR) >= -2147483648 AND max(SK_ID_CURR) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE SK_ID_CURR IS NULL) > 0 OR min(SK_ID_CURR) IS NULL THEN 'bigint' ELSE CASE WHEN min(SK_ID_CURR) >= -128 AND max(SK_ID_CURR) <= 127 THEN 'tinyint' WHEN min(SK_ID_CURR) >= -32768 AND max(SK_ID_CURR) <= 32767 THEN 'smallint' WHEN min(SK_ID_CURR) >= -2147483648 AND max(SK_ID_CURR) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'bigint' AS narrowed FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_ANNUITY' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_ANNUITY IS NULL) > 0 OR min(AMT_ANNUITY) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_ANNUITY) >= -3.4028234663852886e38 AND max(AMT_ANNUITY) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_ANNUITY IS NULL) > 0 OR min(AMT_ANNUITY) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_ANNUITY) >= -3.4028234663852886e38 AND max(AMT_ANNUITY) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_APPLICATION' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_APPLICATION IS NULL) > 0 OR min(AMT_APPLICATION) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_APPLICATION) >= -3.4028234663852886e38 AND max(AMT_APPLICATION) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_APPLICATION IS NULL) > 0 OR min(AMT_APPLICATION) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_APPLICATION) >= -3.4028234663852886e38 AND max(AMT_APPLICATION) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_CREDIT' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_CREDIT IS NULL) > 0 OR min(AMT_CREDIT) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_CREDIT) >= -3.4028234663852886e38 AND max(AMT_CREDIT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_CREDIT IS NULL) > 0 OR min(AMT_CREDIT) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_CREDIT) >= -3.4028234663852886e38 AND max(AMT_CREDIT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_DOWN_PAYMENT' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_DOWN_PAYMENT IS NULL) > 0 OR min(AMT_DOWN_PAYMENT) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_DOWN_PAYMENT) >= -3.4028234663852886e38 AND max(AMT_DOWN_PAYMENT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_DOWN_PAYMENT IS NULL) > 0 OR min(AMT_DOWN_PAYMENT) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_DOWN_PAYMENT) >= -3.4028234663852886e38 AND max(AMT_DOWN_PAYMENT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_GOODS_PRICE' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_GOODS_PRICE IS NULL) > 0 OR min(AMT_GOODS_PRICE) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_GOODS_PRICE) >= -3.4028234663852886e38 AND max(AMT_GOODS_PRICE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_GOODS_PRICE IS NULL) > 0 OR min(AMT_GOODS_PRICE) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_GOODS_PRICE) >= -3.4028234663852886e38 AND max(AMT_GOODS_PRICE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'HOUR_APPR_PROCESS_START' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE HOUR_APPR_PROCESS_START IS NULL) > 0 OR min(HOUR_APPR_PROCESS_START) IS NULL THEN 'int' ELSE CASE WHEN min(HOUR_APPR_PROCESS_START) >= -128 AND max(HOUR_APPR_PROCESS_START) <= 127 THEN 'tinyint' WHEN min(HOUR_APPR_PROCESS_START) >= -32768 AND max(HOUR_APPR_PROCESS_START) <= 32767 THEN 'smallint' WHEN min(HOUR_APPR_PROCESS_START) >= -2147483648 AND max(HOUR_APPR_PROCESS_START) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE HOUR_APPR_PROCESS_START IS NULL) > 0 OR min(HOUR_APPR_PROCESS_START) IS NULL THEN 'int' ELSE CASE WHEN min(HOUR_APPR_PROCESS_START) >= -128 AND max(HOUR_APPR_PROCESS_START) <= 127 THEN 'tinyint' WHEN min(HOUR_APPR_PROCESS_START) >= -32768 AND max(HOUR_APPR_PROCESS_START) <= 32767 THEN 'smallint' WHEN min(HOUR_APPR_PROCESS_START) >= -2147483648 AND max(HOUR_APPR_PROCESS_START) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NFLAG_LAST_APPL_IN_DAY' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE NFLAG_LAST_APPL_IN_DAY IS NULL) > 0 OR min(NFLAG_LAST_APPL_IN_DAY) IS NULL THEN 'int' ELSE CASE WHEN min(NFLAG_LAST_APPL_IN_DAY) >= -128 AND max(NFLAG_LAST_APPL_IN_DAY) <= 127 THEN 'tinyint' WHEN min(NFLAG_LAST_APPL_IN_DAY) >= -32768 AND max(NFLAG_LAST_APPL_IN_DAY) <= 32767 THEN 'smallint' WHEN min(NFLAG_LAST_APPL_IN_DAY) >= -2147483648 AND max(NFLAG_LAST_APPL_IN_DAY) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE NFLAG_LAST_APPL_IN_DAY IS NULL) > 0 OR min(NFLAG_LAST_APPL_IN_DAY) IS NULL THEN 'int' ELSE CASE WHEN min(NFLAG_LAST_APPL_IN_DAY) >= -128 AND max(NFLAG_LAST_APPL_IN_DAY) <= 127 THEN 'tinyint' WHEN min(NFLAG_LAST_APPL_IN_DAY) >= -32768 AND max(NFLAG_LAST_APPL_IN_DAY) <= 32767 THEN 'smallint' WHEN min(NFLAG_LAST_APPL_IN_DAY) >= -2147483648 AND max(NFLAG_LAST_APPL_IN_DAY) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'RATE_DOWN_PAYMENT' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE RATE_DOWN_PAYMENT IS NULL) > 0 OR min(RATE_DOWN_PAYMENT) IS NULL THEN 'double' ELSE CASE WHEN min(RATE_DOWN_PAYMENT) >= -3.4028234663852886e38 AND max(RATE_DOWN_PAYMENT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE RATE_DOWN_PAYMENT IS NULL) > 0 OR min(RATE_DOWN_PAYMENT) IS NULL THEN 'double' ELSE CASE WHEN min(RATE_DOWN_PAYMENT) >= -3.4028234663852886e38 AND max(RATE_DOWN_PAYMENT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'RATE_INTEREST_PRIMARY' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE RATE_INTEREST_PRIMARY IS NULL) > 0 OR min(RATE_INTEREST_PRIMARY) IS NULL THEN 'double' ELSE CASE WHEN min(RATE_INTEREST_PRIMARY) >= -3.4028234663852886e38 AND max(RATE_INTEREST_PRIMARY) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE RATE_INTEREST_PRIMARY IS NULL) > 0 OR min(RATE_INTEREST_PRIMARY) IS NULL THEN 'double' ELSE CASE WHEN min(RATE_INTEREST_PRIMARY) >= -3.4028234663852886e38 AND max(RATE_INTEREST_PRIMARY) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'RATE_INTEREST_PRIVILEGED' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE RATE_INTEREST_PRIVILEGED IS NULL) > 0 OR min(RATE_INTEREST_PRIVILEGED) IS NULL THEN 'double' ELSE CASE WHEN min(RATE_INTEREST_PRIVILEGED) >= -3.4028234663852886e38 AND max(RATE_INTEREST_PRIVILEGED) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE RATE_INTEREST_PRIVILEGED IS NULL) > 0 OR min(RATE_INTEREST_PRIVILEGED) IS NULL THEN 'double' ELSE CASE WHEN min(RATE_INTEREST_PRIVILEGED) >= -3.4028234663852886e38 AND max(RATE_INTEREST_PRIVILEGED) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_DECISION' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE DAYS_DECISION IS NULL) > 0 OR min(DAYS_DECISION) IS NULL THEN 'int' ELSE CASE WHEN min(DAYS_DECISION) >= -128 AND max(DAYS_DECISION) <= 127 THEN 'tinyint' WHEN min(DAYS_DECISION) >= -32768 AND max(DAYS_DECISION) <= 32767 THEN 'smallint' WHEN min(DAYS_DECISION) >= -2147483648 AND max(DAYS_DECISION) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE DAYS_DECISION IS NULL) > 0 OR min(DAYS_DECISION) IS NULL THEN 'int' ELSE CASE WHEN min(DAYS_DECISION) >= -128 AND max(DAYS_DECISION) <= 127 THEN 'tinyint' WHEN min(DAYS_DECISION) >= -32768 AND max(DAYS_DECISION) <= 32767 THEN 'smallint' WHEN min(DAYS_DECISION) >= -2147483648 AND max(DAYS_DECISION) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'SELLERPLACE_AREA' AS column_name, 'bigint' AS source_type, CASE WHEN count(*) FILTER (WHERE SELLERPLACE_AREA IS NULL) > 0 OR min(SELLERPLACE_AREA) IS NULL THEN 'bigint' ELSE CASE WHEN min(SELLERPLACE_AREA) >= -128 AND max(SELLERPLACE_AREA) <= 127 THEN 'tinyint' WHEN min(SELLERPLACE_AREA) >= -32768 AND max(SELLERPLACE_AREA) <= 32767 THEN 'smallint' WHEN min(SELLERPLACE_AREA) >= -2147483648 AND max(SELLERPLACE_AREA) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE SELLERPLACE_AREA IS NULL) > 0 OR min(SELLERPLACE_AREA) IS NULL THEN 'bigint' ELSE CASE WHEN min(SELLERPLACE_AREA) >= -128 AND max(SELLERPLACE_AREA) <= 127 THEN 'tinyint' WHEN min(SELLERPLACE_AREA) >= -32768 AND max(SELLERPLACE_AREA) <= 32767 THEN 'smallint' WHEN min(SELLERPLACE_AREA) >= -2147483648 AND max(SELLERPLACE_AREA) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'bigint' AS narrowed FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'CNT_PAYMENT' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE CNT_PAYMENT IS NULL) > 0 OR min(CNT_PAYMENT) IS NULL THEN 'double' ELSE CASE WHEN min(CNT_PAYMENT) >= -3.4028234663852886e38 AND max(CNT_PAYMENT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE CNT_PAYMENT IS NULL) > 0 OR min(CNT_PAYMENT) IS NULL THEN 'double' ELSE CASE WHEN min(CNT_PAYMENT) >= -3.4028234663852886e38 AND max(CNT_PAYMENT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_FIRST_DRAWING' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE DAYS_FIRST_DRAWING IS NULL) > 0 OR min(DAYS_FIRST_DRAWING) IS NULL THEN 'double' ELSE CASE WHEN min(DAYS_FIRST_DRAWING) >= -3.4028234663852886e38 AND max(DAYS_FIRST_DRAWING) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE DAYS_FIRST_DRAWING IS NULL) > 0 OR min(DAYS_FIRST_DRAWING) IS NULL THEN 'double' ELSE CASE WHEN min(DAYS_FIRST_DRAWING) >= -3.4028234663852886e38 AND max(DAYS_FIRST_DRAWING) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_FIRST_DUE' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE DAYS_FIRST_DUE IS NULL) > 0 OR min(DAYS_FIRST_DUE) IS NULL THEN 'double' ELSE CASE WHEN min(DAYS_FIRST_DUE) >= -3.4028234663852886e38 AND max(DAYS_FIRST_DUE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE DAYS_FIRST_DUE IS NULL) > 0 OR min(DAYS_FIRST_DUE) IS NULL THEN 'double' ELSE CASE WHEN min(DAYS_FIRST_DUE) >= -3.4028234663852886e38 AND max(DAYS_FIRST_DUE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_LAST_DUE_1ST_VERSION' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE DAYS_LAST_DUE_1ST_VERSION IS NULL) > 0 OR min(DAYS_LAST_DUE_1ST_VERSION) IS NULL THEN 'double' ELSE CASE WHEN min(DAYS_LAST_DUE_1ST_VERSION) >= -3.4028234663852886e38 AND max(DAYS_LAST_DUE_1ST_VERSION) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE DAYS_LAST_DUE_1ST_VERSION IS NULL) > 0 OR min(DAYS_LAST_DUE_1ST_VERSION) IS NULL THEN 'double' ELSE CASE WHEN min(DAYS_LAST_DUE_1ST_VERSION) >= -3.4028234663852886e38 AND max(DAYS_LAST_DUE_1ST_VERSION) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_LAST_DUE' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE DAYS_LAST_DUE IS NULL) > 0 OR min(DAYS_LAST_DUE) IS NULL THEN 'double' ELSE CASE WHEN min(DAYS_LAST_DUE) >= -3.4028234663852886e38 AND max(DAYS_LAST_DUE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE DAYS_LAST_DUE IS NULL) > 0 OR min(DAYS_LAST_DUE) IS NULL THEN 'double' ELSE CASE WHEN min(DAYS_LAST_DUE) >= -3.4028234663852886e38 AND max(DAYS_LAST_DUE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_TERMINATION' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE DAYS_TERMINATION IS NULL) > 0 OR min(DAYS_TERMINATION) IS NULL THEN 'double' ELSE CASE WHEN min(DAYS_TERMINATION) >= -3.4028234663852886e38 AND max(DAYS_TERMINATION) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE DAYS_TERMINATION IS NULL) > 0 OR min(DAYS_TERMINATION) IS NULL THEN 'double' ELSE CASE WHEN min(DAYS_TERMINATION) >= -3.4028234663852886e38 AND max(DAYS_TERMINATION) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NFLAG_INSURED_ON_APPROVAL' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE NFLAG_INSURED_ON_APPROVAL IS NULL) > 0 OR min(NFLAG_INSURED_ON_APPROVAL) IS NULL THEN 'double' ELSE CASE WHEN min(NFLAG_INSURED_ON_APPROVAL) >= -3.4028234663852886e38 AND max(NFLAG_INSURED_ON_APPROVAL) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE NFLAG_INSURED_ON_APPROVAL IS NULL) > 0 OR min(NFLAG_INSURED_ON_APPROVAL) IS NULL THEN 'double' ELSE CASE WHEN min(NFLAG_INSURED_ON_APPROVAL) >= -3.4028234663852886e38 AND max(NFLAG_INSURED_ON_APPROVAL) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM previous_application
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'SK_ID_PREV' AS column_name, 'bigint' AS source_type, CASE WHEN count(*) FILTER (WHERE SK_ID_PREV IS NULL) > 0 OR min(SK_ID_PREV) IS NULL THEN 'bigint' ELSE CASE WHEN min(SK_ID_PREV) >= -128 AND max(SK_ID_PREV) <= 127 THEN 'tinyint' WHEN min(SK_ID_PREV) >= -32768 AND max(SK_ID_PREV) <= 32767 THEN 'smallint' WHEN min(SK_ID_PREV) >= -2147483648 AND max(SK_ID_PREV) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE SK_ID_PREV IS NULL) > 0 OR min(SK_ID_PREV) IS NULL THEN 'bigint' ELSE CASE WHEN min(SK_ID_PREV) >= -128 AND max(SK_ID_PREV) <= 127 THEN 'tinyint' WHEN min(SK_ID_PREV) >= -32768 AND max(SK_ID_PREV) <= 32767 THEN 'smallint' WHEN min(SK_ID_PREV) >= -2147483648 AND max(SK_ID_PREV) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'bigint' AS narrowed FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'SK_ID_CURR' AS column_name, 'bigint' AS source_type, CASE WHEN count(*) FILTER (WHERE SK_ID_CURR IS NULL) > 0 OR min(SK_ID_CURR) IS NULL THEN 'bigint' ELSE CASE WHEN min(SK_ID_CURR) >= -128 AND max(SK_ID_CURR) <= 127 THEN 'tinyint' WHEN min(SK_ID_CURR) >= -32768 AND max(SK_ID_CURR) <= 32767 THEN 'smallint' WHEN min(SK_ID_CURR) >= -2147483648 AND max(SK_ID_CURR) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE SK_ID_CURR IS NULL) > 0 OR min(SK_ID_CURR) IS NULL THEN 'bigint' ELSE CASE WHEN min(SK_ID_CURR) >= -128 AND max(SK_ID_CURR) <= 127 THEN 'tinyint' WHEN min(SK_ID_CURR) >= -32768 AND max(SK_ID_CURR) <= 32767 THEN 'smallint' WHEN min(SK_ID_CURR) >= -2147483648 AND max(SK_ID_CURR) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'bigint' AS narrowed FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'MONTHS_BALANCE' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE MONTHS_BALANCE IS NULL) > 0 OR min(MONTHS_BALANCE) IS NULL THEN 'int' ELSE CASE WHEN min(MONTHS_BALANCE) >= -128 AND max(MONTHS_BALANCE) <= 127 THEN 'tinyint' WHEN min(MONTHS_BALANCE) >= -32768 AND max(MONTHS_BALANCE) <= 32767 THEN 'smallint' WHEN min(MONTHS_BALANCE) >= -2147483648 AND max(MONTHS_BALANCE) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE MONTHS_BALANCE IS NULL) > 0 OR min(MONTHS_BALANCE) IS NULL THEN 'int' ELSE CASE WHEN min(MONTHS_BALANCE) >= -128 AND max(MONTHS_BALANCE) <= 127 THEN 'tinyint' WHEN min(MONTHS_BALANCE) >= -32768 AND max(MONTHS_BALANCE) <= 32767 THEN 'smallint' WHEN min(MONTHS_BALANCE) >= -2147483648 AND max(MONTHS_BALANCE) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'CNT_INSTALMENT' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE CNT_INSTALMENT IS NULL) > 0 OR min(CNT_INSTALMENT) IS NULL THEN 'double' ELSE CASE WHEN min(CNT_INSTALMENT) >= -3.4028234663852886e38 AND max(CNT_INSTALMENT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE CNT_INSTALMENT IS NULL) > 0 OR min(CNT_INSTALMENT) IS NULL THEN 'double' ELSE CASE WHEN min(CNT_INSTALMENT) >= -3.4028234663852886e38 AND max(CNT_INSTALMENT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'CNT_INSTALMENT_FUTURE' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE CNT_INSTALMENT_FUTURE IS NULL) > 0 OR min(CNT_INSTALMENT_FUTURE) IS NULL THEN 'double' ELSE CASE WHEN min(CNT_INSTALMENT_FUTURE) >= -3.4028234663852886e38 AND max(CNT_INSTALMENT_FUTURE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE CNT_INSTALMENT_FUTURE IS NULL) > 0 OR min(CNT_INSTALMENT_FUTURE) IS NULL THEN 'double' ELSE CASE WHEN min(CNT_INSTALMENT_FUTURE) >= -3.4028234663852886e38 AND max(CNT_INSTALMENT_FUTURE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'SK_DPD' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE SK_DPD IS NULL) > 0 OR min(SK_DPD) IS NULL THEN 'int' ELSE CASE WHEN min(SK_DPD) >= -128 AND max(SK_DPD) <= 127 THEN 'tinyint' WHEN min(SK_DPD) >= -32768 AND max(SK_DPD) <= 32767 THEN 'smallint' WHEN min(SK_DPD) >= -2147483648 AND max(SK_DPD) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE SK_DPD IS NULL) > 0 OR min(SK_DPD) IS NULL THEN 'int' ELSE CASE WHEN min(SK_DPD) >= -128 AND max(SK_DPD) <= 127 THEN 'tinyint' WHEN min(SK_DPD) >= -32768 AND max(SK_DPD) <= 32767 THEN 'smallint' WHEN min(SK_DPD) >= -2147483648 AND max(SK_DPD) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'SK_DPD_DEF' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE SK_DPD_DEF IS NULL) > 0 OR min(SK_DPD_DEF) IS NULL THEN 'int' ELSE CASE WHEN min(SK_DPD_DEF) >= -128 AND max(SK_DPD_DEF) <= 127 THEN 'tinyint' WHEN min(SK_DPD_DEF) >= -32768 AND max(SK_DPD_DEF) <= 32767 THEN 'smallint' WHEN min(SK_DPD_DEF) >= -2147483648 AND max(SK_DPD_DEF) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE SK_DPD_DEF IS NULL) > 0 OR min(SK_DPD_DEF) IS NULL THEN 'int' ELSE CASE WHEN min(SK_DPD_DEF) >= -128 AND max(SK_DPD_DEF) <= 127 THEN 'tinyint' WHEN min(SK_DPD_DEF) >= -32768 AND max(SK_DPD_DEF) <= 32767 THEN 'smallint' WHEN min(SK_DPD_DEF) >= -2147483648 AND max(SK_DPD_DEF) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM pos_cash_balance
UNION ALL
SELECT 'installments_payments' AS table_name, 'SK_ID_PREV' AS column_name, 'bigint' AS source_type, CASE WHEN count(*) FILTER (WHERE SK_ID_PREV IS NULL) > 0 OR min(SK_ID_PREV) IS NULL THEN 'bigint' ELSE CASE WHEN min(SK_ID_PREV) >= -128 AND max(SK_ID_PREV) <= 127 THEN 'tinyint' WHEN min(SK_ID_PREV) >= -32768 AND max(SK_ID_PREV) <= 32767 THEN 'smallint' WHEN min(SK_ID_PREV) >= -2147483648 AND max(SK_ID_PREV) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE SK_ID_PREV IS NULL) > 0 OR min(SK_ID_PREV) IS NULL THEN 'bigint' ELSE CASE WHEN min(SK_ID_PREV) >= -128 AND max(SK_ID_PREV) <= 127 THEN 'tinyint' WHEN min(SK_ID_PREV) >= -32768 AND max(SK_ID_PREV) <= 32767 THEN 'smallint' WHEN min(SK_ID_PREV) >= -2147483648 AND max(SK_ID_PREV) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'bigint' AS narrowed FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'SK_ID_CURR' AS column_name, 'bigint' AS source_type, CASE WHEN count(*) FILTER (WHERE SK_ID_CURR IS NULL) > 0 OR min(SK_ID_CURR) IS NULL THEN 'bigint' ELSE CASE WHEN min(SK_ID_CURR) >= -128 AND max(SK_ID_CURR) <= 127 THEN 'tinyint' WHEN min(SK_ID_CURR) >= -32768 AND max(SK_ID_CURR) <= 32767 THEN 'smallint' WHEN min(SK_ID_CURR) >= -2147483648 AND max(SK_ID_CURR) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE SK_ID_CURR IS NULL) > 0 OR min(SK_ID_CURR) IS NULL THEN 'bigint' ELSE CASE WHEN min(SK_ID_CURR) >= -128 AND max(SK_ID_CURR) <= 127 THEN 'tinyint' WHEN min(SK_ID_CURR) >= -32768 AND max(SK_ID_CURR) <= 32767 THEN 'smallint' WHEN min(SK_ID_CURR) >= -2147483648 AND max(SK_ID_CURR) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'bigint' AS narrowed FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'NUM_INSTALMENT_VERSION' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE NUM_INSTALMENT_VERSION IS NULL) > 0 OR min(NUM_INSTALMENT_VERSION) IS NULL THEN 'double' ELSE CASE WHEN min(NUM_INSTALMENT_VERSION) >= -3.4028234663852886e38 AND max(NUM_INSTALMENT_VERSION) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE NUM_INSTALMENT_VERSION IS NULL) > 0 OR min(NUM_INSTALMENT_VERSION) IS NULL THEN 'double' ELSE CASE WHEN min(NUM_INSTALMENT_VERSION) >= -3.4028234663852886e38 AND max(NUM_INSTALMENT_VERSION) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'NUM_INSTALMENT_NUMBER' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE NUM_INSTALMENT_NUMBER IS NULL) > 0 OR min(NUM_INSTALMENT_NUMBER) IS NULL THEN 'int' ELSE CASE WHEN min(NUM_INSTALMENT_NUMBER) >= -128 AND max(NUM_INSTALMENT_NUMBER) <= 127 THEN 'tinyint' WHEN min(NUM_INSTALMENT_NUMBER) >= -32768 AND max(NUM_INSTALMENT_NUMBER) <= 32767 THEN 'smallint' WHEN min(NUM_INSTALMENT_NUMBER) >= -2147483648 AND max(NUM_INSTALMENT_NUMBER) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE NUM_INSTALMENT_NUMBER IS NULL) > 0 OR min(NUM_INSTALMENT_NUMBER) IS NULL THEN 'int' ELSE CASE WHEN min(NUM_INSTALMENT_NUMBER) >= -128 AND max(NUM_INSTALMENT_NUMBER) <= 127 THEN 'tinyint' WHEN min(NUM_INSTALMENT_NUMBER) >= -32768 AND max(NUM_INSTALMENT_NUMBER) <= 32767 THEN 'smallint' WHEN min(NUM_INSTALMENT_NUMBER) >= -2147483648 AND max(NUM_INSTALMENT_NUMBER) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'DAYS_INSTALMENT' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE DAYS_INSTALMENT IS NULL) > 0 OR min(DAYS_INSTALMENT) IS NULL THEN 'double' ELSE CASE WHEN min(DAYS_INSTALMENT) >= -3.4028234663852886e38 AND max(DAYS_INSTALMENT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE DAYS_INSTALMENT IS NULL) > 0 OR min(DAYS_INSTALMENT) IS NULL THEN 'double' ELSE CASE WHEN min(DAYS_INSTALMENT) >= -3.4028234663852886e38 AND max(DAYS_INSTALMENT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'DAYS_ENTRY_PAYMENT' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT IS NULL) > 0 OR min(DAYS_ENTRY_PAYMENT) IS NULL THEN 'double' ELSE CASE WHEN min(DAYS_ENTRY_PAYMENT) >= -3.4028234663852886e38 AND max(DAYS_ENTRY_PAYMENT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT IS NULL) > 0 OR min(DAYS_ENTRY_PAYMENT) IS NULL THEN 'double' ELSE CASE WHEN min(DAYS_ENTRY_PAYMENT) >= -3.4028234663852886e38 AND max(DAYS_ENTRY_PAYMENT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'AMT_INSTALMENT' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_INSTALMENT IS NULL) > 0 OR min(AMT_INSTALMENT) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_INSTALMENT) >= -3.4028234663852886e38 AND max(AMT_INSTALMENT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_INSTALMENT IS NULL) > 0 OR min(AMT_INSTALMENT) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_INSTALMENT) >= -3.4028234663852886e38 AND max(AMT_INSTALMENT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'AMT_PAYMENT' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_PAYMENT IS NULL) > 0 OR min(AMT_PAYMENT) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_PAYMENT) >= -3.4028234663852886e38 AND max(AMT_PAYMENT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_PAYMENT IS NULL) > 0 OR min(AMT_PAYMENT) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_PAYMENT) >= -3.4028234663852886e38 AND max(AMT_PAYMENT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM installments_payments
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'SK_ID_PREV' AS column_name, 'bigint' AS source_type, CASE WHEN count(*) FILTER (WHERE SK_ID_PREV IS NULL) > 0 OR min(SK_ID_PREV) IS NULL THEN 'bigint' ELSE CASE WHEN min(SK_ID_PREV) >= -128 AND max(SK_ID_PREV) <= 127 THEN 'tinyint' WHEN min(SK_ID_PREV) >= -32768 AND max(SK_ID_PREV) <= 32767 THEN 'smallint' WHEN min(SK_ID_PREV) >= -2147483648 AND max(SK_ID_PREV) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE SK_ID_PREV IS NULL) > 0 OR min(SK_ID_PREV) IS NULL THEN 'bigint' ELSE CASE WHEN min(SK_ID_PREV) >= -128 AND max(SK_ID_PREV) <= 127 THEN 'tinyint' WHEN min(SK_ID_PREV) >= -32768 AND max(SK_ID_PREV) <= 32767 THEN 'smallint' WHEN min(SK_ID_PREV) >= -2147483648 AND max(SK_ID_PREV) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'bigint' AS narrowed FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'SK_ID_CURR' AS column_name, 'bigint' AS source_type, CASE WHEN count(*) FILTER (WHERE SK_ID_CURR IS NULL) > 0 OR min(SK_ID_CURR) IS NULL THEN 'bigint' ELSE CASE WHEN min(SK_ID_CURR) >= -128 AND max(SK_ID_CURR) <= 127 THEN 'tinyint' WHEN min(SK_ID_CURR) >= -32768 AND max(SK_ID_CURR) <= 32767 THEN 'smallint' WHEN min(SK_ID_CURR) >= -2147483648 AND max(SK_ID_CURR) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE SK_ID_CURR IS NULL) > 0 OR min(SK_ID_CURR) IS NULL THEN 'bigint' ELSE CASE WHEN min(SK_ID_CURR) >= -128 AND max(SK_ID_CURR) <= 127 THEN 'tinyint' WHEN min(SK_ID_CURR) >= -32768 AND max(SK_ID_CURR) <= 32767 THEN 'smallint' WHEN min(SK_ID_CURR) >= -2147483648 AND max(SK_ID_CURR) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'bigint' AS narrowed FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'MONTHS_BALANCE' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE MONTHS_BALANCE IS NULL) > 0 OR min(MONTHS_BALANCE) IS NULL THEN 'int' ELSE CASE WHEN min(MONTHS_BALANCE) >= -128 AND max(MONTHS_BALANCE) <= 127 THEN 'tinyint' WHEN min(MONTHS_BALANCE) >= -32768 AND max(MONTHS_BALANCE) <= 32767 THEN 'smallint' WHEN min(MONTHS_BALANCE) >= -2147483648 AND max(MONTHS_BALANCE) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE MONTHS_BALANCE IS NULL) > 0 OR min(MONTHS_BALANCE) IS NULL THEN 'int' ELSE CASE WHEN min(MONTHS_BALANCE) >= -128 AND max(MONTHS_BALANCE) <= 127 THEN 'tinyint' WHEN min(MONTHS_BALANCE) >= -32768 AND max(MONTHS_BALANCE) <= 32767 THEN 'smallint' WHEN min(MONTHS_BALANCE) >= -2147483648 AND max(MONTHS_BALANCE) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_BALANCE' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_BALANCE IS NULL) > 0 OR min(AMT_BALANCE) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_BALANCE) >= -3.4028234663852886e38 AND max(AMT_BALANCE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_BALANCE IS NULL) > 0 OR min(AMT_BALANCE) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_BALANCE) >= -3.4028234663852886e38 AND max(AMT_BALANCE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_CREDIT_LIMIT_ACTUAL' AS column_name, 'bigint' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_CREDIT_LIMIT_ACTUAL IS NULL) > 0 OR min(AMT_CREDIT_LIMIT_ACTUAL) IS NULL THEN 'bigint' ELSE CASE WHEN min(AMT_CREDIT_LIMIT_ACTUAL) >= -128 AND max(AMT_CREDIT_LIMIT_ACTUAL) <= 127 THEN 'tinyint' WHEN min(AMT_CREDIT_LIMIT_ACTUAL) >= -32768 AND max(AMT_CREDIT_LIMIT_ACTUAL) <= 32767 THEN 'smallint' WHEN min(AMT_CREDIT_LIMIT_ACTUAL) >= -2147483648 AND max(AMT_CREDIT_LIMIT_ACTUAL) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_CREDIT_LIMIT_ACTUAL IS NULL) > 0 OR min(AMT_CREDIT_LIMIT_ACTUAL) IS NULL THEN 'bigint' ELSE CASE WHEN min(AMT_CREDIT_LIMIT_ACTUAL) >= -128 AND max(AMT_CREDIT_LIMIT_ACTUAL) <= 127 THEN 'tinyint' WHEN min(AMT_CREDIT_LIMIT_ACTUAL) >= -32768 AND max(AMT_CREDIT_LIMIT_ACTUAL) <= 32767 THEN 'smallint' WHEN min(AMT_CREDIT_LIMIT_ACTUAL) >= -2147483648 AND max(AMT_CREDIT_LIMIT_ACTUAL) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'bigint' AS narrowed FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_DRAWINGS_ATM_CURRENT' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_DRAWINGS_ATM_CURRENT IS NULL) > 0 OR min(AMT_DRAWINGS_ATM_CURRENT) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_DRAWINGS_ATM_CURRENT) >= -3.4028234663852886e38 AND max(AMT_DRAWINGS_ATM_CURRENT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_DRAWINGS_ATM_CURRENT IS NULL) > 0 OR min(AMT_DRAWINGS_ATM_CURRENT) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_DRAWINGS_ATM_CURRENT) >= -3.4028234663852886e38 AND max(AMT_DRAWINGS_ATM_CURRENT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_DRAWINGS_CURRENT' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_DRAWINGS_CURRENT IS NULL) > 0 OR min(AMT_DRAWINGS_CURRENT) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_DRAWINGS_CURRENT) >= -3.4028234663852886e38 AND max(AMT_DRAWINGS_CURRENT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_DRAWINGS_CURRENT IS NULL) > 0 OR min(AMT_DRAWINGS_CURRENT) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_DRAWINGS_CURRENT) >= -3.4028234663852886e38 AND max(AMT_DRAWINGS_CURRENT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_DRAWINGS_OTHER_CURRENT' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_DRAWINGS_OTHER_CURRENT IS NULL) > 0 OR min(AMT_DRAWINGS_OTHER_CURRENT) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_DRAWINGS_OTHER_CURRENT) >= -3.4028234663852886e38 AND max(AMT_DRAWINGS_OTHER_CURRENT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_DRAWINGS_OTHER_CURRENT IS NULL) > 0 OR min(AMT_DRAWINGS_OTHER_CURRENT) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_DRAWINGS_OTHER_CURRENT) >= -3.4028234663852886e38 AND max(AMT_DRAWINGS_OTHER_CURRENT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_DRAWINGS_POS_CURRENT' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_DRAWINGS_POS_CURRENT IS NULL) > 0 OR min(AMT_DRAWINGS_POS_CURRENT) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_DRAWINGS_POS_CURRENT) >= -3.4028234663852886e38 AND max(AMT_DRAWINGS_POS_CURRENT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_DRAWINGS_POS_CURRENT IS NULL) > 0 OR min(AMT_DRAWINGS_POS_CURRENT) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_DRAWINGS_POS_CURRENT) >= -3.4028234663852886e38 AND max(AMT_DRAWINGS_POS_CURRENT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_INST_MIN_REGULARITY' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_INST_MIN_REGULARITY IS NULL) > 0 OR min(AMT_INST_MIN_REGULARITY) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_INST_MIN_REGULARITY) >= -3.4028234663852886e38 AND max(AMT_INST_MIN_REGULARITY) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_INST_MIN_REGULARITY IS NULL) > 0 OR min(AMT_INST_MIN_REGULARITY) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_INST_MIN_REGULARITY) >= -3.4028234663852886e38 AND max(AMT_INST_MIN_REGULARITY) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_PAYMENT_CURRENT' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_PAYMENT_CURRENT IS NULL) > 0 OR min(AMT_PAYMENT_CURRENT) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_PAYMENT_CURRENT) >= -3.4028234663852886e38 AND max(AMT_PAYMENT_CURRENT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_PAYMENT_CURRENT IS NULL) > 0 OR min(AMT_PAYMENT_CURRENT) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_PAYMENT_CURRENT) >= -3.4028234663852886e38 AND max(AMT_PAYMENT_CURRENT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_PAYMENT_TOTAL_CURRENT' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_PAYMENT_TOTAL_CURRENT IS NULL) > 0 OR min(AMT_PAYMENT_TOTAL_CURRENT) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_PAYMENT_TOTAL_CURRENT) >= -3.4028234663852886e38 AND max(AMT_PAYMENT_TOTAL_CURRENT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_PAYMENT_TOTAL_CURRENT IS NULL) > 0 OR min(AMT_PAYMENT_TOTAL_CURRENT) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_PAYMENT_TOTAL_CURRENT) >= -3.4028234663852886e38 AND max(AMT_PAYMENT_TOTAL_CURRENT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_RECEIVABLE_PRINCIPAL' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_RECEIVABLE_PRINCIPAL IS NULL) > 0 OR min(AMT_RECEIVABLE_PRINCIPAL) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_RECEIVABLE_PRINCIPAL) >= -3.4028234663852886e38 AND max(AMT_RECEIVABLE_PRINCIPAL) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_RECEIVABLE_PRINCIPAL IS NULL) > 0 OR min(AMT_RECEIVABLE_PRINCIPAL) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_RECEIVABLE_PRINCIPAL) >= -3.4028234663852886e38 AND max(AMT_RECEIVABLE_PRINCIPAL) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_RECIVABLE' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_RECIVABLE IS NULL) > 0 OR min(AMT_RECIVABLE) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_RECIVABLE) >= -3.4028234663852886e38 AND max(AMT_RECIVABLE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_RECIVABLE IS NULL) > 0 OR min(AMT_RECIVABLE) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_RECIVABLE) >= -3.4028234663852886e38 AND max(AMT_RECIVABLE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_TOTAL_RECEIVABLE' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE AMT_TOTAL_RECEIVABLE IS NULL) > 0 OR min(AMT_TOTAL_RECEIVABLE) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_TOTAL_RECEIVABLE) >= -3.4028234663852886e38 AND max(AMT_TOTAL_RECEIVABLE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE AMT_TOTAL_RECEIVABLE IS NULL) > 0 OR min(AMT_TOTAL_RECEIVABLE) IS NULL THEN 'double' ELSE CASE WHEN min(AMT_TOTAL_RECEIVABLE) >= -3.4028234663852886e38 AND max(AMT_TOTAL_RECEIVABLE) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'CNT_DRAWINGS_ATM_CURRENT' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE CNT_DRAWINGS_ATM_CURRENT IS NULL) > 0 OR min(CNT_DRAWINGS_ATM_CURRENT) IS NULL THEN 'double' ELSE CASE WHEN min(CNT_DRAWINGS_ATM_CURRENT) >= -3.4028234663852886e38 AND max(CNT_DRAWINGS_ATM_CURRENT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE CNT_DRAWINGS_ATM_CURRENT IS NULL) > 0 OR min(CNT_DRAWINGS_ATM_CURRENT) IS NULL THEN 'double' ELSE CASE WHEN min(CNT_DRAWINGS_ATM_CURRENT) >= -3.4028234663852886e38 AND max(CNT_DRAWINGS_ATM_CURRENT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'CNT_DRAWINGS_CURRENT' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE CNT_DRAWINGS_CURRENT IS NULL) > 0 OR min(CNT_DRAWINGS_CURRENT) IS NULL THEN 'int' ELSE CASE WHEN min(CNT_DRAWINGS_CURRENT) >= -128 AND max(CNT_DRAWINGS_CURRENT) <= 127 THEN 'tinyint' WHEN min(CNT_DRAWINGS_CURRENT) >= -32768 AND max(CNT_DRAWINGS_CURRENT) <= 32767 THEN 'smallint' WHEN min(CNT_DRAWINGS_CURRENT) >= -2147483648 AND max(CNT_DRAWINGS_CURRENT) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE CNT_DRAWINGS_CURRENT IS NULL) > 0 OR min(CNT_DRAWINGS_CURRENT) IS NULL THEN 'int' ELSE CASE WHEN min(CNT_DRAWINGS_CURRENT) >= -128 AND max(CNT_DRAWINGS_CURRENT) <= 127 THEN 'tinyint' WHEN min(CNT_DRAWINGS_CURRENT) >= -32768 AND max(CNT_DRAWINGS_CURRENT) <= 32767 THEN 'smallint' WHEN min(CNT_DRAWINGS_CURRENT) >= -2147483648 AND max(CNT_DRAWINGS_CURRENT) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'CNT_DRAWINGS_OTHER_CURRENT' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE CNT_DRAWINGS_OTHER_CURRENT IS NULL) > 0 OR min(CNT_DRAWINGS_OTHER_CURRENT) IS NULL THEN 'double' ELSE CASE WHEN min(CNT_DRAWINGS_OTHER_CURRENT) >= -3.4028234663852886e38 AND max(CNT_DRAWINGS_OTHER_CURRENT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE CNT_DRAWINGS_OTHER_CURRENT IS NULL) > 0 OR min(CNT_DRAWINGS_OTHER_CURRENT) IS NULL THEN 'double' ELSE CASE WHEN min(CNT_DRAWINGS_OTHER_CURRENT) >= -3.4028234663852886e38 AND max(CNT_DRAWINGS_OTHER_CURRENT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'CNT_DRAWINGS_POS_CURRENT' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE CNT_DRAWINGS_POS_CURRENT IS NULL) > 0 OR min(CNT_DRAWINGS_POS_CURRENT) IS NULL THEN 'double' ELSE CASE WHEN min(CNT_DRAWINGS_POS_CURRENT) >= -3.4028234663852886e38 AND max(CNT_DRAWINGS_POS_CURRENT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE CNT_DRAWINGS_POS_CURRENT IS NULL) > 0 OR min(CNT_DRAWINGS_POS_CURRENT) IS NULL THEN 'double' ELSE CASE WHEN min(CNT_DRAWINGS_POS_CURRENT) >= -3.4028234663852886e38 AND max(CNT_DRAWINGS_POS_CURRENT) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'CNT_INSTALMENT_MATURE_CUM' AS column_name, 'double' AS source_type, CASE WHEN count(*) FILTER (WHERE CNT_INSTALMENT_MATURE_CUM IS NULL) > 0 OR min(CNT_INSTALMENT_MATURE_CUM) IS NULL THEN 'double' ELSE CASE WHEN min(CNT_INSTALMENT_MATURE_CUM) >= -3.4028234663852886e38 AND max(CNT_INSTALMENT_MATURE_CUM) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE CNT_INSTALMENT_MATURE_CUM IS NULL) > 0 OR min(CNT_INSTALMENT_MATURE_CUM) IS NULL THEN 'double' ELSE CASE WHEN min(CNT_INSTALMENT_MATURE_CUM) >= -3.4028234663852886e38 AND max(CNT_INSTALMENT_MATURE_CUM) <= 3.4028234663852886e38 THEN 'float' ELSE 'double' END END) <> 'double' AS narrowed FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'SK_DPD' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE SK_DPD IS NULL) > 0 OR min(SK_DPD) IS NULL THEN 'int' ELSE CASE WHEN min(SK_DPD) >= -128 AND max(SK_DPD) <= 127 THEN 'tinyint' WHEN min(SK_DPD) >= -32768 AND max(SK_DPD) <= 32767 THEN 'smallint' WHEN min(SK_DPD) >= -2147483648 AND max(SK_DPD) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE SK_DPD IS NULL) > 0 OR min(SK_DPD) IS NULL THEN 'int' ELSE CASE WHEN min(SK_DPD) >= -128 AND max(SK_DPD) <= 127 THEN 'tinyint' WHEN min(SK_DPD) >= -32768 AND max(SK_DPD) <= 32767 THEN 'smallint' WHEN min(SK_DPD) >= -2147483648 AND max(SK_DPD) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'SK_DPD_DEF' AS column_name, 'int' AS source_type, CASE WHEN count(*) FILTER (WHERE SK_DPD_DEF IS NULL) > 0 OR min(SK_DPD_DEF) IS NULL THEN 'int' ELSE CASE WHEN min(SK_DPD_DEF) >= -128 AND max(SK_DPD_DEF) <= 127 THEN 'tinyint' WHEN min(SK_DPD_DEF) >= -32768 AND max(SK_DPD_DEF) <= 32767 THEN 'smallint' WHEN min(SK_DPD_DEF) >= -2147483648 AND max(SK_DPD_DEF) <= 2147483647 THEN 'int' ELSE 'bigint' END END AS target_type, (CASE WHEN count(*) FILTER (WHERE SK_DPD_DEF IS NULL) > 0 OR min(SK_DPD_DEF) IS NULL THEN 'int' ELSE CASE WHEN min(SK_DPD_DEF) >= -128 AND max(SK_DPD_DEF) <= 127 THEN 'tinyint' WHEN min(SK_DPD_DEF) >= -32768 AND max(SK_DPD_DEF) <= 32767 THEN 'smallint' WHEN min(SK_DPD_DEF) >= -2147483648 AND max(SK_DPD_DEF) <= 2147483647 THEN 'int' ELSE 'bigint' END END) <> 'int' AS narrowed FROM credit_card_balance
