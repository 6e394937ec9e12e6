, c AS (SELECT DISTINCT CycleDate, RecType, MRID_AGENT_NO, MRID_FILLER, MRRecNum, RecNum, SeqNum, StartBytePos, AGENT_NAME, AGENT_LEVEL, HIRE_DATE, AGENT_STATUS, YTD_COMMISSION, REGION, APPT_CNT FROM cur),
p AS (SELECT DISTINCT CycleDate, RecType, MRID_AGENT_NO, MRID_FILLER, MRRecNum, RecNum, SeqNum, StartBytePos, AGENT_NAME, AGENT_LEVEL, HIRE_DATE, AGENT_STATUS, YTD_COMMISSION, REGION, APPT_CNT FROM prev),
j AS (
    SELECT c.CycleDate AS c_CycleDate, c.RecType AS c_RecType, c.MRID_AGENT_NO AS c_MRID_AGENT_NO, c.MRID_FILLER AS c_MRID_FILLER, c.MRRecNum AS c_MRRecNum, c.RecNum AS c_RecNum, c.SeqNum AS c_SeqNum, c.StartBytePos AS c_StartBytePos, c.AGENT_NAME AS c_AGENT_NAME, c.AGENT_LEVEL AS c_AGENT_LEVEL, c.HIRE_DATE AS c_HIRE_DATE, c.AGENT_STATUS AS c_AGENT_STATUS, c.YTD_COMMISSION AS c_YTD_COMMISSION, c.REGION AS c_REGION, c.APPT_CNT AS c_APPT_CNT, p.CycleDate AS p_CycleDate, p.RecType AS p_RecType, p.MRID_AGENT_NO AS p_MRID_AGENT_NO, p.MRID_FILLER AS p_MRID_FILLER, p.MRRecNum AS p_MRRecNum, p.RecNum AS p_RecNum, p.SeqNum AS p_SeqNum, p.StartBytePos AS p_StartBytePos, p.AGENT_NAME AS p_AGENT_NAME, p.AGENT_LEVEL AS p_AGENT_LEVEL, p.HIRE_DATE AS p_HIRE_DATE, p.AGENT_STATUS AS p_AGENT_STATUS, p.YTD_COMMISSION AS p_YTD_COMMISSION, p.REGION AS p_REGION, p.APPT_CNT AS p_APPT_CNT,
        CASE WHEN p.MRID_AGENT_NO IS NULL AND p.MRID_FILLER IS NULL AND p.SeqNum IS NULL AND p.CycleDate IS NULL THEN 'I'
             WHEN c.MRID_AGENT_NO IS NULL AND c.MRID_FILLER IS NULL AND c.SeqNum IS NULL AND c.CycleDate IS NULL THEN 'D'
             WHEN c.AGENT_NAME IS DISTINCT FROM p.AGENT_NAME OR c.AGENT_LEVEL IS DISTINCT FROM p.AGENT_LEVEL OR c.HIRE_DATE IS DISTINCT FROM p.HIRE_DATE OR c.AGENT_STATUS IS DISTINCT FROM p.AGENT_STATUS OR c.YTD_COMMISSION IS DISTINCT FROM p.YTD_COMMISSION OR c.REGION IS DISTINCT FROM p.REGION OR c.APPT_CNT IS DISTINCT FROM p.APPT_CNT THEN 'U' END AS op
    FROM c FULL OUTER JOIN p ON c.MRID_AGENT_NO IS NOT DISTINCT FROM p.MRID_AGENT_NO AND c.MRID_FILLER IS NOT DISTINCT FROM p.MRID_FILLER AND c.SeqNum IS NOT DISTINCT FROM p.SeqNum
)
SELECT
    CASE WHEN op = 'D' THEN p_CycleDate ELSE c_CycleDate END AS CycleDate,
    CASE WHEN op = 'D' THEN p_RecType ELSE c_RecType END AS RecType,
    CASE WHEN op = 'D' THEN p_MRID_AGENT_NO ELSE c_MRID_AGENT_NO END AS MRID_AGENT_NO,
    CASE WHEN op = 'D' THEN p_MRID_FILLER ELSE c_MRID_FILLER END AS MRID_FILLER,
    CASE WHEN op = 'D' THEN p_MRRecNum ELSE c_MRRecNum END AS MRRecNum,
    CASE WHEN op = 'D' THEN p_RecNum ELSE c_RecNum END AS RecNum,
    CASE WHEN op = 'D' THEN p_SeqNum ELSE c_SeqNum END AS SeqNum,
    CASE WHEN op = 'D' THEN p_StartBytePos ELSE c_StartBytePos END AS StartBytePos,
    CASE WHEN op = 'D' THEN p_AGENT_NAME ELSE c_AGENT_NAME END AS AGENT_NAME,
    CASE WHEN op = 'D' THEN p_AGENT_LEVEL ELSE c_AGENT_LEVEL END AS AGENT_LEVEL,
    CASE WHEN op = 'D' THEN p_HIRE_DATE ELSE c_HIRE_DATE END AS HIRE_DATE,
    CASE WHEN op = 'D' THEN p_AGENT_STATUS ELSE c_AGENT_STATUS END AS AGENT_STATUS,
    CASE WHEN op = 'D' THEN p_YTD_COMMISSION ELSE c_YTD_COMMISSION END AS YTD_COMMISSION,
    CASE WHEN op = 'D' THEN p_REGION ELSE c_REGION END AS REGION,
    CASE WHEN op = 'D' THEN p_APPT_CNT ELSE c_APPT_CNT END AS APPT_CNT,
    op AS datalake_operation, '20260331' AS datalake_timestamp
FROM j WHERE op IS NOT NULL
