-- uses: daily_panel
SELECT
    * EXCLUDE (capillary_refill, gcs_total),
    if(capillary_refill = 0.0, 1, 0) AS "capillary_refill->0.0",
    if(capillary_refill = 1.0, 1, 0) AS "capillary_refill->1.0",
    if(gcs_total = 10, 1, 0) AS "gcs_total->10",
    if(gcs_total = 11, 1, 0) AS "gcs_total->11",
    if(gcs_total = 12, 1, 0) AS "gcs_total->12",
    if(gcs_total = 13, 1, 0) AS "gcs_total->13",
    if(gcs_total = 14, 1, 0) AS "gcs_total->14",
    if(gcs_total = 15, 1, 0) AS "gcs_total->15",
    if(gcs_total = 3, 1, 0) AS "gcs_total->3",
    if(gcs_total = 4, 1, 0) AS "gcs_total->4",
    if(gcs_total = 5, 1, 0) AS "gcs_total->5",
    if(gcs_total = 6, 1, 0) AS "gcs_total->6",
    if(gcs_total = 7, 1, 0) AS "gcs_total->7",
    if(gcs_total = 8, 1, 0) AS "gcs_total->8",
    if(gcs_total = 9, 1, 0) AS "gcs_total->9"
FROM daily_panel
