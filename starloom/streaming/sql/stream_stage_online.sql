SELECT * FROM ${streaming.streamed_online_sales} ANTI JOIN staged_online USING (online_sales_key)
