"""DuckDB reference SQL for the database query."""

DATABASE_FORECAST_APPEND = """
SELECT crtr_ymd, crtr_hr, busi_id, sta_id, charg_typ, charg_hr, reg_dt FROM published_forecasts
"""
