-- The agent master table (folder agtmast-AM01) in both generations.
WITH cur AS (
    SELECT path, line_no,
        CASE WHEN v[1] = '\N' THEN NULL ELSE v[1] END AS CycleDate,
        CASE WHEN v[2] = '\N' THEN NULL ELSE v[2] END AS RecType,
        CASE WHEN v[3] = '\N' THEN NULL ELSE v[3] END AS MRID_AGENT_NO,
        CASE WHEN v[4] = '\N' THEN NULL ELSE v[4] END AS MRID_FILLER,
        CASE WHEN v[5] = '\N' THEN NULL ELSE v[5] END AS MRRecNum,
        CASE WHEN v[6] = '\N' THEN NULL ELSE v[6] END AS RecNum,
        CASE WHEN v[7] = '\N' THEN NULL ELSE v[7] END AS SeqNum,
        CASE WHEN v[8] = '\N' THEN NULL ELSE v[8] END AS StartBytePos,
        CASE WHEN v[9] = '\N' THEN NULL ELSE v[9] END AS AGENT_NAME,
        CASE WHEN v[10] = '\N' THEN NULL ELSE v[10] END AS AGENT_LEVEL,
        CASE WHEN v[11] = '\N' THEN NULL ELSE v[11] END AS HIRE_DATE,
        CASE WHEN v[12] = '\N' THEN NULL ELSE v[12] END AS AGENT_STATUS,
        CASE WHEN v[13] = '\N' THEN NULL ELSE v[13] END AS YTD_COMMISSION,
        CASE WHEN v[14] = '\N' THEN NULL ELSE v[14] END AS REGION,
        CASE WHEN v[15] = '\N' THEN NULL ELSE v[15] END AS APPT_CNT
    FROM (SELECT path, line_no, string_split(line, chr(9)) AS v FROM lake_lines
          WHERE contains(path, '/current/agtmast-AM01/') AND line_no <> 1)
),
prev AS (
    SELECT path, line_no,
        CASE WHEN v[1] = '\N' THEN NULL ELSE v[1] END AS CycleDate,
        CASE WHEN v[2] = '\N' THEN NULL ELSE v[2] END AS RecType,
        CASE WHEN v[3] = '\N' THEN NULL ELSE v[3] END AS MRID_AGENT_NO,
        CASE WHEN v[4] = '\N' THEN NULL ELSE v[4] END AS MRID_FILLER,
        CASE WHEN v[5] = '\N' THEN NULL ELSE v[5] END AS MRRecNum,
        CASE WHEN v[6] = '\N' THEN NULL ELSE v[6] END AS RecNum,
        CASE WHEN v[7] = '\N' THEN NULL ELSE v[7] END AS SeqNum,
        CASE WHEN v[8] = '\N' THEN NULL ELSE v[8] END AS StartBytePos,
        CASE WHEN v[9] = '\N' THEN NULL ELSE v[9] END AS AGENT_NAME,
        CASE WHEN v[10] = '\N' THEN NULL ELSE v[10] END AS AGENT_LEVEL,
        CASE WHEN v[11] = '\N' THEN NULL ELSE v[11] END AS HIRE_DATE,
        CASE WHEN v[12] = '\N' THEN NULL ELSE v[12] END AS AGENT_STATUS,
        CASE WHEN v[13] = '\N' THEN NULL ELSE v[13] END AS YTD_COMMISSION,
        CASE WHEN v[14] = '\N' THEN NULL ELSE v[14] END AS REGION,
        CASE WHEN v[15] = '\N' THEN NULL ELSE v[15] END AS APPT_CNT
    FROM (SELECT path, line_no, string_split(line, chr(9)) AS v FROM lake_lines
          WHERE contains(path, '/previous/agtmast-AM01/') AND line_no <> 1)
)
