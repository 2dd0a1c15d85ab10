SELECT stay_id, los, if(isnan(los), NULL, los * 24) AS los_hours FROM icu_stays
