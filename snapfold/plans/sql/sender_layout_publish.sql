WITH stored AS (
    SELECT 'orders' AS table_name, * EXCLUDE (shipments) FROM latest_documents
    UNION ALL BY NAME
    SELECT 'shipments' AS table_name, is_file, order_id, shipments, updated_at FROM latest_documents
    UNION ALL BY NAME
    SELECT 'products' AS table_name, * FROM document_products
    UNION ALL BY NAME
    SELECT DISTINCT 'sellers' AS table_name, is_file, seller_id, seller_name, seller_sku, variant_id
    FROM document_products
    UNION ALL BY NAME
    SELECT 'trusted' AS table_name, *, DATE '2024-07-15' AS dt_processamento FROM document_lines
)
SELECT table_name,
       order_id AS txt_detl_idt_pedi_pgto, customer_id AS cod_idef_clie, created_at AS dat_hor_tran,
       item_name AS nom_item, offer_id AS cod_ofrt_ineo_requ, list_price AS vlr_oril,
       sale_price AS vlr_prod, offer_discount AS vlr_prod_ofrt_desc, quantity AS qtd_item_pedi,
       seller_sku AS idt_vrne_venr, seller_id AS idt_venr, seller_name AS nom_venr,
       variant_id AS cod_vrne_prod,
       [CASE WHEN s IS NOT NULL THEN {
           cod_tipo_entg: s.delivery_type,
           cod_venr: s.seller_id,
           dat_emis_cpvt: s.receipt_at,
           list_item_envo: [CASE WHEN l IS NOT NULL THEN {
               cod_prod: l.variant_id,
               cod_prod_venr: l.seller_sku,
               qtd_prod: l.quantity,
               stat_entg: l.line_status
           } END FOR l IN s.lines],
           nom_stat_entg: s.shipment_status
       } END FOR s IN shipments] AS list_envo,
       payment_status AS stat_pgto, order_status AS stat_pedi, updated_at AS dat_atui,
       dt_processamento
FROM stored
WHERE is_file
