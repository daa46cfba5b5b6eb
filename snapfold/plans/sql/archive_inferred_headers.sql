SELECT doc ->> 'txt_detl_idt_pedi_pgto' AS order_id,
       doc ->> 'cod_idef_clie' AS customer_id,
       doc ->> 'dat_hor_tran' AS created_at,
       doc ->> 'stat_pgto' AS payment_status,
       doc ->> 'stat_pedi' AS order_status,
       doc ->> 'dat_atui' AS updated_at
FROM json_documents
WHERE NOT is_file AND order_id IS NOT NULL
