SELECT POLICY_NO,
    arg_max(CHG_ID, (CHG_DATE IS NOT NULL, CHG_DATE, CHG_ID IS NOT NULL, CHG_ID, line_id)) AS CHG_ID,
    arg_max(ADDR_LINE, (CHG_DATE IS NOT NULL, CHG_DATE, CHG_ID IS NOT NULL, CHG_ID, line_id)) AS ADDR_LINE,
    arg_max(CITY, (CHG_DATE IS NOT NULL, CHG_DATE, CHG_ID IS NOT NULL, CHG_ID, line_id)) AS CITY,
    arg_max(STATE, (CHG_DATE IS NOT NULL, CHG_DATE, CHG_ID IS NOT NULL, CHG_ID, line_id)) AS STATE,
    arg_max(ZIP, (CHG_DATE IS NOT NULL, CHG_DATE, CHG_ID IS NOT NULL, CHG_ID, line_id)) AS ZIP,
    arg_max(CHG_DATE, (CHG_DATE IS NOT NULL, CHG_DATE, CHG_ID IS NOT NULL, CHG_ID, line_id)) AS CHG_DATE
FROM addresses WHERE POLICY_NO IS NOT NULL GROUP BY POLICY_NO
