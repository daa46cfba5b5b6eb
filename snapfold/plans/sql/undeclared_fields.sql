WITH found AS (
    SELECT arrived_time, unnest(list_distinct(
        [k FOR k IN json_keys(doc) IF k NOT IN (
            'txt_detl_idt_pedi_pgto', 'cod_idef_clie', 'dat_hor_tran', 'dat_atui', 'stat_pgto',
            'stat_pedi', 'list_item_pedi', 'list_envo'
        )]
        || ['list_item_pedi.' || k
            FOR k IN flatten(json_keys(doc, '$.list_item_pedi[*]')) IF k NOT IN (
            'nom_item', 'cod_ofrt_ineo_requ', 'vlr_oril', 'vlr_prod', 'vlr_prod_ofrt_desc',
            'qtd_item_pedi', 'idt_venr', 'nom_venr', 'idt_vrne_venr', 'cod_vrne_prod'
        )]
        || ['list_envo.' || k FOR k IN flatten(json_keys(doc, '$.list_envo[*]')) IF k NOT IN (
            'cod_tipo_entg', 'cod_venr', 'dat_emis_cpvt', 'nom_stat_entg', 'list_item_envo'
        )]
        || ['list_envo.list_item_envo.' || k
            FOR k IN flatten(json_keys(doc, '$.list_envo[*].list_item_envo[*]'))
            IF k NOT IN ('cod_prod', 'cod_prod_venr', 'qtd_prod', 'stat_entg')]
    )) AS field_path
    FROM accepted_documents
    WHERE is_file
)
SELECT field_path, count(*) AS document_count,
       min(arrived_time) AS first_arrived, max(arrived_time) AS last_arrived
FROM found
GROUP BY ALL
