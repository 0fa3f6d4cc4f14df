SELECT unnest(['dim_date', 'dim_customer', 'dim_film', 'dim_store', 'dim_staff', 'fact_rental', 'fact_payment'])
       AS table_name
