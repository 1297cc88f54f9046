SELECT DISTINCT term_code, crn,
    CASE
        WHEN subj_code IN ('FY', 'SK') THEN 'UC'
        WHEN subj_code IN ('ED', 'SE', 'RD', 'EC') THEN 'ED'
        WHEN subj_code IN ('MJ', 'SP', 'MC') THEN 'MC'
        WHEN subj_code IN ('HI', 'SO', 'SS', 'PS', 'PA', 'RP', 'PL') THEN 'SS'
        WHEN subj_code IN ('EN', 'RU', 'AB', 'HD', 'SA', 'FR') THEN 'EN'
        WHEN subj_code IN ('EH', 'BF', 'BI', 'PH', 'CH', 'SC') THEN 'NSEH'
        WHEN subj_code IN ('MA', 'CS') THEN 'MCIS'
        WHEN subj_code IN ('RE', 'PE', 'HL', 'PED') THEN 'HPER'
        WHEN subj_code IN ('OMP', 'AC', 'BA') THEN 'BA'
        WHEN subj_code IN ('AR', 'TH', 'MU') THEN 'FA'
        WHEN subj_code = 'MS' THEN 'ROTC'
        WHEN subj_code IN ('CJ', 'ET', 'SW') THEN subj_code
        ELSE 'ROOT'
    END AS account_id,
    CASE
        WHEN regexp_full_match(seq_numb, 'E0[1-4]') THEN 'online'
        WHEN regexp_full_match(seq_numb, 'HE[1-3]|DE[1-9]|DE10') THEN 'blended'
        ELSE 'on_campus'
    END AS course_format
FROM class_sections
