SELECT portfolio_id, row_no,
       CASE WHEN contains(c1, 'Indicatif') OR contains(c1, 'Entré le') OR contains(c1, 'nan')
            THEN NULL ELSE c1 END AS c1,
       CASE WHEN contains(c6, 'Indicatif') OR contains(c6, 'Entré le') OR contains(c6, 'nan')
            THEN NULL ELSE c6 END AS c6
FROM address_sheet
