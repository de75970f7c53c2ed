SELECT DISTINCT home_fps, COMMODITY_CODE FROM ration_txn WHERE home_fps IS NOT NULL AND COMMODITY_CODE IS NOT NULL
