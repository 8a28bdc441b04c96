-- Every version of every study in the columns of the raw table, with `fetch_id` and `age`.
WITH plucked AS (
    SELECT
        *,
        [
            nullif(translate(text, chr(10) || chr(13), ' '), '')
            FOR text IN json_extract_string(study, [
                '$.identificationModule.nctId',
                '$.identificationModule.orgStudyIdInfo.id',
                '$.identificationModule.briefTitle',
                '$.identificationModule.officialTitle',
                '$.statusModule.overallStatus',
                '$.statusModule.startDateStruct.date',
                '$.statusModule.startDateStruct.type',
                '$.statusModule.primaryCompletionDateStruct.date',
                '$.statusModule.primaryCompletionDateStruct.type',
                '$.statusModule.completionDateStruct.date',
                '$.statusModule.completionDateStruct.type',
                '$.statusModule.studyFirstPostDateStruct.date',
                '$.designModule.studyType',
                '$.designModule.primaryPurpose',
                '$.designModule.enrollmentInfo.count',
                '$.designModule.enrollmentInfo.type',
                '$.sponsorCollaboratorsModule.leadSponsor.name',
                '$.sponsorCollaboratorsModule.leadSponsor.class',
                '$.descriptionModule.briefSummary',
                '$.oversightModule.isFdaRegulatedDrug',
                '$.oversightModule.isFdaRegulatedDevice'
            ])
        ] AS leaf,
        [
            nullif(translate(list_aggregate(list, 'string_agg', '|'), chr(10) || chr(13), ' '), '')
            FOR list IN [
                study ->> '$.designModule.phases[*]',
                study ->> '$.conditionsModule.conditions[*]',
                study ->> '$.conditionsModule.keywords[*]'
            ]
        ] AS joined,
        [
            to_json([e FOR e, i IN coalesce(list, []) IF e <> '' AND list_position(list, e) = i])::VARCHAR
            FOR list IN [
                study ->> '$.contactsLocationsModule.locations[*].country',
                study ->> '$.armsInterventionsModule.interventions[*].type'
            ]
        ] AS encoded,
        json_extract(study, '$.dispositionEventsModule.dispositionEvents[*]') AS events
    FROM {{page_studies}}
)
SELECT
    leaf[1] AS nct_id,
    leaf[2] AS org_study_id,
    leaf[3] AS brief_title,
    leaf[4] AS official_title,
    leaf[5] AS overall_status,
    leaf[6] AS start_date,
    leaf[7] AS start_date_type,
    leaf[8] AS primary_completion_date,
    leaf[9] AS primary_completion_date_type,
    leaf[10] AS completion_date,
    leaf[11] AS completion_date_type,
    try_cast(regexp_extract(leaf[12], '^\d{4}-\d\d-\d\d$') AS DATE) AS study_first_posted_date,
    leaf[13] AS study_type,
    joined[1] AS phases,
    leaf[14] AS primary_purpose,
    try_cast(regexp_extract(leaf[15], '^-?\d+$') AS BIGINT) AS enrollment_count,
    leaf[16] AS enrollment_type,
    leaf[17] AS lead_sponsor_name,
    leaf[18] AS lead_sponsor_class,
    joined[2] AS conditions,
    joined[3] AS keywords,
    leaf[19] AS brief_summary,
    (leaf[20] = 'true') IS TRUE AS is_fda_regulated_drug,
    (leaf[21] = 'true') IS TRUE AS is_fda_regulated_device,
    coalesce(json_array_length(study, '$.contactsLocationsModule.locations'), 0)::BIGINT AS locations_count,
    encoded[1] AS countries,
    encoded[2] AS intervention_types,
    to_json([
        {
            'disposition_type_code': coalesce(event ->> 'dispositionTypeCode', ''),
            'disposition_description': coalesce(event ->> 'dispositionDescription', ''),
            'disposition_date': coalesce(event ->> 'dispositionDate', '')
        }
        FOR event IN coalesce(events, [])
    ])::VARCHAR AS disposition_events,
    fetch_id,
    age
FROM plucked
